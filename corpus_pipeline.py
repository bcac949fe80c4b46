"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of input tables. Its
result is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an
executor only reruns a few tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadtally.functions.expressions import quoted_name
from roadtally.llm import jobs
from roadtally.llm.decontamination import drop_contaminated
from roadtally.llm.line_dedup import drop_repeated_lines
from roadtally.llm.near_duplicates import drop_near_duplicates
from roadtally.sources.archive import Archive
from roadtally.sources.folders import HadoopPath, ScratchSpace, new_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are non-toxic. If there are no toxic labels, all documents are kept.
    """
    return docs.filter(
        jobs.train_toxicity_model(spark, sf_dir).score(spark, "text") < 0.5
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines from the texts and recompute ``n_chars``.

    No documents are dropped. A text that is null or has all its lines removed becomes empty.
    """
    cleaned_df = drop_repeated_lines(docs, with_counts=False)
    result_df = cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
    return result_df.select(*map(quoted_name, docs.columns))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per cluster of exact and near duplicates. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``.

    Texts with no words are kept. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, Archive(spark, sf_dir).table("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences: one row per piece, with its position and token ``ids``.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return jobs.list_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, keeping only the final output.

    The output is written to ``target``, which must not exist yet, or by default to a new shared
    directory. Every stage accepts null or duplicate ids, extra columns and empty input.
    """
    docs = Archive(spark, sf_dir).table("documents")
    *cleaning_stages, (_, final_stage) = STAGES
    target = target or new_scratch_folder(spark, "corpus").path
    if HadoopPath(spark, target).exists():
        raise FileExistsError(f"{target} exists already")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(target)
    return spark.read.parquet(target)
