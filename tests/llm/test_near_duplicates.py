"""Tests for BagMinHash against exact similarity, and clustering against an all-pairs reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from roadtally.llm.bagminhash import EMPTY_SLOT, compute_signatures
from roadtally.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicates,
    near_duplicate_classes,
)
from roadtally.llm.shared_shingles import shared_shingle_bounds
from roadtally.llm.shingles import SimilarityConfig
from roadtally.llm.words import KEY_BITS, Bags
from roadtally.sources.folders import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.rows import values


def bags(*weighted_bags):
    keys = [
        row << KEY_BITS | key for row, bag in enumerate(weighted_bags) for key in bag
    ]
    counts = [weight for bag in weighted_bags for weight in bag.values()]
    return Bags(len(weighted_bags), np.array(keys, np.uint64), np.array(counts))


def jaccard(first, second):
    return (first & second).total() / (first | second).total() if first or second else 1


def brute_force_clusters(rows):
    def count_shingles(text):
        tokens = text.lower().split()
        return Counter(
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        )

    shingles, cluster_ids = {n: count_shingles(text) for n, text in rows}, {
        n: n for n, _ in rows
    }
    for a, b in itertools.combinations(shingles, 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and jaccard(shingles[a], shingles[b]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                n: min_id if cluster_id == max_id else cluster_id
                for n, cluster_id in cluster_ids.items()
            }
    return sorted(
        (n, cluster_id) for n, cluster_id in cluster_ids.items() if n != cluster_id
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 7}, {1: 6, 2: 5, 3: 1}),
        ({1: 1_000_000, 2: 300_000}, {1: 700_000, 2: 450_001}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: n + 1 for n in range(50)}, {n: 50 - n for n in range(50)}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    num_slots = 20_000
    expected = jaccard(Counter(first), Counter(second))
    left, right = compute_signatures(bags(first, second), num_slots)
    assert (left == right).mean() == pytest.approx(
        expected, abs=4 * (0.25 / num_slots) ** 0.5
    )


def test_signature_is_independent_of_batch():
    bag = {3: 2, 8: 77}
    batch_signatures = compute_signatures(bags({1: 1}, {}, bag), 125)
    assert (batch_signatures[2] == compute_signatures(bags(bag), 125)[0]).all()
    assert (batch_signatures[1] == EMPTY_SLOT).all() and (
        batch_signatures[0] < EMPTY_SLOT
    ).all()


@pytest.mark.parametrize(
    "block_shingles", [400_000, 6_000], ids=["one block", "many blocks"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    rng, texts = random.Random(1), []
    for _ in range(70):
        edited_words = words(150, seed=1)
        for position in rng.sample(range(150), rng.randint(1, 4)):
            edited_words[position] = rng.choice(("the", "of", f"typo{len(texts)}"))
        texts.append(" ".join(edited_words))
    texts += [
        " ".join(words(400, seed=2)[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        f"{generate_text(80, seed=3)} {generate_text(size, seed=100 + size)}"
        for size in range(2, 60, 2)
    ]
    texts += ["ha " * size for size in (44, 54, 104)]
    texts += [texts[0]] * 30 + ["Two words", "two  WORDS"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    duplicates_df = find_duplicates(
        make_documents_df(spark, rows), block_shingles=block_shingles
    )
    assert values(duplicates_df, "doc_id", "class_id") == brute_force_clusters(rows)


@pytest.mark.parametrize("tasks", [1, 5])
def test_counts_only_shingles_shared_across_clusters(spark, tasks):
    shared_text = generate_text(24, seed=1)
    unique_text = generate_text(50, seed=2)
    rows = [
        (1, f"{shared_text} {unique_text}"),
        (1, unique_text),
        (2, shared_text),
        (3, generate_text(9, seed=3)),
        (4, ""),
    ]
    docs_df = make_documents_df(spark, rows).toDF("class_id", "text").repartition(tasks)
    with ScratchSpace(spark) as scratch:
        bounds_df = shared_shingle_bounds(
            docs_df, 2_000_000, SimilarityConfig(), scratch
        )
        assert values(bounds_df, "class_id", "shared") == [
            (1, 20),
            (2, 20),
            (3, 0),
            (4, 0),
        ]


def test_assigns_edge_case_documents_to_expected_clusters(spark):
    same_prefix_text = VERY_LONG_TEXT[:400_000] + generate_text(60_000, seed=5)
    rows = [
        *EDGE_CASE_DOCS,
        (906, f"a new start {VERY_LONG_TEXT}"),
        (907, same_prefix_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "class_id", "bucket", "weight", "digest"
    )
    assert values(near_duplicate_classes(docs_df), "doc_id", "class_id", "is_kept") == [
        (None, None, True),
        (901, 901, True),
        (902, 901, False),
        (903, 901, False),
        *[(904, 904, True)] * 2,
        (905, 905, True),
        (906, 905, False),
        (907, 907, True),
    ]


def test_empty_input_preserves_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, []), "class_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and deduplicated_df.isEmpty()
