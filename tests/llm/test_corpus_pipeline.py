"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadtally.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter"
QUESTION = generate_text(20, seed=999)
CLEAN_DOCS = [(n, generate_text(60, n, 300)) for n in range(60)]
TOXIC_DOCS = [
    (100 + n, f"{generate_text(60, 100 + n, 300)} you morons") for n in range(20)
]
FOOTER_DOCS = [
    (200 + n, f"{generate_text(60, 200 + n, 300)}\n{FOOTER}") for n in range(3)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, f"{CLEAN_DOCS[1][1]} indeed")]
CONTAMINATED_DOCS = [(400, f"{generate_text(60, 400, 300)} {QUESTION}")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(
        spark,
        CLEAN_DOCS
        + TOXIC_DOCS
        + FOOTER_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCS,
    )
    label_rows = [(n, int(n >= 100)) for n, _ in CLEAN_DOCS + TOXIC_DOCS[:15]]
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "score", "n_lines", "class_id", "contamination"
        ),
        "labels": create_local_df(spark, label_rows, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_packs_exactly_the_clean_documents(spark, folder):
    expected = dict(CLEAN_DOCS + FOOTER_DOCS + EDGE_CASE_DOCS)
    expected |= {n: expected[n].removesuffix(f"\n{FOOTER}") for n in (200, 201)}
    del expected[902], expected[903]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in expected.items()
    }
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id: piece.doc_tokens for piece in pieces} == {
        n: len(token_ids[n]) for n in token_ids
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert (
            piece.ids
            == token_ids[piece.doc_id][piece.start :][: piece.length].tobytes()
        )


def test_fails_fast_when_target_exists(spark, folder):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, folder, target=folder)


def test_boilerplate_removal_updates_char_count(spark, folder):
    docs_df = make_documents_df(spark, FOOTER_DOCS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    cleaned_rows = corpus_pipeline.drop_boilerplate(spark, docs_df, folder).collect()
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)
    assert [row.doc_id for row in cleaned_rows if FOOTER in row.text] == [202]


def test_stages_handle_empty_input_and_preserve_schema(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result_df.isEmpty() for result_df in results)
    assert all(result_df.dtypes == empty_df.dtypes for result_df in results[:-1])
