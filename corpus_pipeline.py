"""The training-corpus pipeline: filter, deduplicate, decontaminate and mix documents.

``run`` applies the stages in order to the ``documents`` table.  Each stage's
result is written before the next one reads it, so a stopped run loses one
stage at most and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.decontaminate import drop_contaminated
from basketlens.llm.line_dedup import drop_shared_lines
from basketlens.llm.mixing import mix_sources
from basketlens.llm.quality import keep_good
from basketlens.llm.simhash import drop_near_duplicates
from basketlens.llm.tables import stored


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that several documents share from all but the first."""
    return drop_shared_lines(docs, size_column="n_chars", counts=False)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring sources to their shares of the training mix."""
    return mix_sources(docs, copy_column=None)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the folder's ``documents`` and return the final mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
