"""Near-duplicate detection using BagMinHash LSH banding and exact verification.

Two documents are linked if they share an LSH bucket and their shingle similarity meets the
threshold. Each connected component is a class. Candidate pairs are never materialized or shuffled:

1. Exact duplicates are linked to their minimum id and excluded from later steps.
2. Documents that share buckets are grouped into blocks of bounded size. Each task verifies one
   block plus the leaders of its buckets, skipping pairs it has already connected. This resolves
   every small group, and even a group of a million near duplicates through its leaders.
3. In buckets that still span multiple classes and blocks, members that provably have no remaining
   link are pruned. This eliminates documents that only share a passage.
4. Each remaining document is compared with every other block that may contain a match.

Bucket sizes are not capped, so no link within a bucket is missed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from roadtally.functions.expressions import alias_columns
from roadtally.llm.batches import text_udf
from roadtally.llm.shared_shingles import shared_shingle_bounds
from roadtally.llm.shingles import SimilarityConfig
from roadtally.operators.components import connected_components, flatten_forest, relabel
from roadtally.operators.joins import broadcast_if_small
from roadtally.sources.folders import ScratchSpace

# Target block size in shingles. Each document also counts for a fixed overhead.
BLOCK_SHINGLES = 400_000
DOCUMENT_SHINGLES = 1_000
BLOCKS_PER_ROW = 1_000
# Prevents rounding errors from pruning a pair that lies exactly on the threshold.
EPSILON = 1e-9


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in its class) and ``is_kept`` for every row.

    Null, empty and blank texts form one class. Rows that share an id are treated as one document,
    linked through any of its texts. A row with a null id has no class and is kept. Texts are
    compared without truncation, and other columns are ignored.
    """
    duplicates = broadcast_if_small(find_duplicates(docs, similarity))
    joined = docs.select("doc_id").join(duplicates, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "class_id IS NULL AS is_kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, with all their columns."""
    duplicate_ids = find_duplicates(docs, similarity).select("doc_id")
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def find_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return materialized ``doc_id`` and ``class_id`` rows, excluding each class's minimum id."""
    spark = docs.sparkSession
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).dropna()
    with ScratchSpace(spark) as scratch:
        exact_links, members = _find_exact_duplicates_and_buckets(
            texts, similarity, scratch
        )
        candidates = _assign_candidate_blocks(
            members, similarity, block_shingles, scratch
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
        )
        texts = scratch.store(
            candidate_texts.join(candidates.select("doc_id", "buckets"), "doc_id")
        )

        with_leaders = candidates.selectExpr(
            "block", "explode(leaders || array(doc_id)) AS doc_id"
        )
        groups = with_leaders.distinct().selectExpr(
            "block AS meeting", "doc_id", "doc_id AS class_id", "doc_id AS side"
        )
        classes = connected_components(
            _verify_candidates(groups, texts, similarity).union(exact_links), scratch
        )

        labeled = relabel(
            candidates.withColumn("class_id", col("doc_id")), "class_id", classes
        )
        members = _find_unresolved_members(
            labeled.withColumn("bucket", explode("buckets")), scratch
        )
        if not members.isEmpty():
            members = _find_unresolved_members(
                _prune_candidates(members, texts, similarity, scratch), scratch
            )
            links = _verify_candidates(
                _assign_block_pairs(members, scratch), texts, similarity
            )
            classes = connected_components(links, scratch, classes)
        return ScratchSpace(spark).store(classes.toDF("doc_id", "class_id"))


def _find_exact_duplicates_and_buckets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return links from exact duplicates to their canonical id, and bucket rows for the rest."""
    sketch_udf = text_udf(
        texts.sparkSession,
        similarity.sketches,
        "struct<weight: bigint, buckets: array<bigint>>",
    )
    sketch_columns = alias_columns(digest="unhex(md5(text))", sketch=sketch_udf("text"))
    sketches = scratch.store(texts.select("doc_id", *sketch_columns))
    groups = sketches.groupBy("digest").agg(
        *alias_columns(class_id="min(doc_id)", size="count(*)")
    )
    canonical_ids = broadcast_if_small(
        scratch.store(groups.filter("size > 1").drop("size"))
    )
    joined = sketches.join(canonical_ids, "digest", "left")
    members = joined.filter("class_id IS NULL OR class_id = doc_id").selectExpr(
        "explode(sketch.buckets) AS bucket", "doc_id", "sketch.weight"
    )
    return joined.filter("class_id != doc_id").select("doc_id", "class_id"), members


def _assign_candidate_blocks(
    members: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``weight``, ``buckets``, ``leaders`` and ``block`` for documents that share a bucket.

    A bucket's leader is its minimum id. Following minimum leaders transitively groups similar
    documents under the same root (``home``). Oversized groups are salted by a hash of the id.
    """
    leader_aggs = alias_columns(
        size="count(*)", leader="min(doc_id)", leader_weight="min_by(weight, doc_id)"
    )
    shared_buckets = scratch.store(
        members.groupBy("bucket").agg(*leader_aggs).filter("size > 1")
    )
    length_filter = f"{similarity.threshold} * leader_weight <= weight"
    doc_aggs = alias_columns(
        weight="min(weight)",
        buckets="collect_set(bucket)",
        leaders=f"collect_set(leader) FILTER (WHERE {length_filter})",
        home="min(leader)",
    )
    shared_members = members.join(broadcast_if_small(shared_buckets), "bucket")
    candidates = scratch.store(shared_members.groupBy("doc_id").agg(*doc_aggs))
    parent_links = candidates.filter("home != doc_id").selectExpr(
        "doc_id AS node", "home AS component"
    )
    with_roots = relabel(candidates, "home", flatten_forest(parent_links, scratch))

    block_count = alias_columns(
        blocks=f"ceil(sum(weight + {DOCUMENT_SHINGLES}) / {block_shingles})"
    )
    oversized = scratch.store(
        with_roots.groupBy("home").agg(*block_count).filter("blocks > 1")
    )
    block_key = expr("xxhash64(home, pmod(xxhash64(doc_id), blocks))")
    with_blocks = with_roots.join(
        broadcast_if_small(oversized), "home", "left"
    ).withColumn("block", block_key)
    return scratch.store(with_blocks.drop("home", "blocks"))


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the sides of each ``meeting`` group and return links spanning the matched classes."""

    def find_links(docs: pa.Table) -> pa.Table:
        return similarity.links(docs)

    grouped = groups.join(texts, "doc_id").groupBy("meeting")
    return grouped.applyInArrow(find_links, "class_id bigint, linked_to bigint")


def _find_unresolved_members(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return members of buckets that span multiple classes and blocks, with bucket statistics.

    The buckets are materialized before being joined back so that Spark can split a skewed one.
    """
    members = members.select("bucket", "doc_id", "weight", "block", "class_id")
    by_class = members.groupBy("bucket", "class_id").agg(
        *alias_columns(
            held="count(*)", weight="min(weight)", low="min(block)", high="max(block)"
        )
    )
    bucket_aggs = alias_columns(
        size="sum(held)",
        lightest="min(weight)",
        usual_class="max_by(class_id, held)",
        is_unsettled="count(*) > 1 AND min(low) < max(high)",
    )
    buckets = (
        by_class.groupBy("bucket")
        .agg(*bucket_aggs)
        .filter("is_unsettled")
        .drop("is_unsettled")
    )
    return scratch.store(
        members.join(broadcast_if_small(scratch.store(buckets)), "bucket")
    )


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Filter out members that cannot match a document of another class in their bucket.

    A document's overlap with any such match is at most the number of shingles it shares with all
    other classes, and the match's weight is at least the bucket's minimum weight.
    """
    docs = scratch.store(members.select("doc_id", "class_id", "weight").distinct())
    (total_shingles,) = docs.agg(F.sum("weight")).first()
    with_texts = texts.join(broadcast_if_small(docs), "doc_id")
    overlap_bounds = scratch.store(
        shared_shingle_bounds(with_texts, total_shingles, similarity, scratch)
    )

    overlap = "least(coalesce(shared, 0), weight)"
    union = f"weight + greatest(lightest - {overlap}, 0)"
    can_match = f"{overlap} >= {similarity.threshold - EPSILON}D * ({union})"
    return members.join(broadcast_if_small(overlap_bounds), "class_id", "left").filter(
        can_match
    )


def _assign_block_pairs(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign each document to a block pair for every other block that may contain a match.

    Members of a bucket's most common class only need the blocks of its other members. Blocks are
    shuffled as arrays of bounded length, so a document's buckets are merged before the explode.
    """
    members = members.withColumn("is_usual", expr("class_id = usual_class"))
    target_blocks = members.selectExpr(
        "bucket",
        "block",
        f"pmod(block, ceil(size / {BLOCKS_PER_ROW})) AS portion",
        "explode(if(is_usual, array(false), array(false, true))) AS is_usual",
    )
    block_aggs = alias_columns(hosts="collect_set(block)")
    block_lists = scratch.store(
        target_blocks.groupBy("bucket", "is_usual", "portion").agg(*block_aggs)
    )
    return (
        members.join(block_lists, ["bucket", "is_usual"])
        .groupBy("doc_id", "class_id", "block", "portion")
        .agg(*alias_columns(hosts="array_distinct(flatten(collect_list(hosts)))"))
        .withColumn("host", explode("hosts"))
        .filter("host != block")
        .selectExpr("block ^ host AS meeting", "doc_id", "class_id", "block AS side")
        .distinct()
    )
