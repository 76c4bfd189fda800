"""Build a training mix from raw documents, stage by stage.

Each stage is a function of (spark, docs, folder).  It works on all that the
previous stage kept; its result is written as Parquet and read again, so a stage
can be rerun alone.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantbeam.llm import decontamination, line_dedup, line_quality, mixing, simhash
from quantbeam.llm.queries import read_table
from quantbeam.llm.text import word_count
from quantbeam.session import stored


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, then the documents that fail or lose too much text."""
    kept = line_quality.judge_quality(docs).filter("kept")
    return _with_text(kept.drop("text").withColumnRenamed("clean_text", "text"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents that consist of nothing else."""
    left = line_dedup.drop_repeated_lines(docs)
    return _with_text(left.filter("lines_deleted = 0 or text <> ''"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents by source weight, one row per pass, in the order of the mix."""
    weights = mixing.cyclic_weights(docs, [1, 2, 3])
    return mixing.mixture(mixing.mix_sources(docs, weights, word_count(F.col("text"))))


def _with_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again."""
    return rows.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
