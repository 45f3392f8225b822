"""From raw documents to a training corpus, one stage after another.

Each stage takes what its predecessor kept, written as Parquet in the shared work folder.
All but the last return the columns of ``documents``; the last adds mixing weights.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.decontamination import remove_contaminated
from tickerflow.llm.line_dedup import drop_repeated_lines
from tickerflow.llm.near_duplicates import near_duplicates
from tickerflow.llm.quality_rules import reject_poor_documents
from tickerflow.llm.source_mixing import mix_domains
from tickerflow.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain limits or lie far from the usual ones of their language and source."""
    return reject_poor_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that several documents repeat, but in one of them."""
    left = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*(c if c in ("text", "n_chars") else f"row.{c}" for c in docs.columns))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of several rows with the same doc_id and text."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how often training should draw each document, and drop those it never should.

    Columns of ``docs`` named rate or copies are replaced.
    """
    mixed = mix_domains(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    return mixed.where("copies > 0").select(
        *(f"row.`{c}`" for c in docs.columns if c.lower() not in ("rate", "copies")), "rate", "copies")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
