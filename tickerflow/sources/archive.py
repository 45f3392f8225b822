"""Archived daily snapshots and the daily bar series derived from them.

Each archive file is a full history of one symbol as of its run date, so the
same bar recurs in every later file.  ``daily_bars`` resolves that to one bar
per (symbol, date): the copy from the latest run date, ties to the greatest
file name and then the greatest values.  That is a ``max`` over a struct, a
partially aggregated group-by; after it a symbol holds at most one row per
calendar day, so per-symbol windows downstream are bounded by the calendar,
not by how often a hot symbol was archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.expressions import bar_date, parse_date
from tickerflow.sources.tables import read_table

PRICE_VOLUME = ("open", "high", "low", "close", "volume")


def archive_run_date(file_name: F.Column | str) -> F.Column:
    """Run date of an archive file ``<bucket>/stock/<run_date>/<file>``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return parse_date(F.get(F.split(c, "/"), F.lit(2)))


def snapshots(records: DataFrame) -> DataFrame:
    """Archive rows of finished ``.avro`` files with ``run_date``, ``symbol``
    and ``bar_date``."""
    return (
        records.where(F.col("file_name").endswith(".avro"))
        .select(
            "file_name",
            archive_run_date("file_name").alias("run_date"),
            F.col("metadata.symbol").alias("symbol"),
            bar_date("timestamp").alias("bar_date"),
            "metadata", "timestamp", *PRICE_VOLUME,
        )
    )


def latest_copy_per_bar(snaps: DataFrame) -> DataFrame:
    """One row per (symbol, bar_date) from the latest run date, ties to the
    greatest file name, then the greatest (open, high, low, close, volume)."""
    return (
        snaps.where(F.col("bar_date").isNotNull())
        .groupBy("symbol", "bar_date")
        .agg(F.max(F.struct("run_date", "file_name", *PRICE_VOLUME)).alias("_best"))
        .select("symbol", "bar_date", "_best.run_date", "_best.file_name",
                *[F.col(f"_best.{c}").alias(c) for c in PRICE_VOLUME])
    )


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bar series: ``symbol, bar_date, run_date, file_name, open, high,
    low, close, volume``, one row per symbol and date."""
    records = read_table(spark, root, "archive_records")
    return latest_copy_per_bar(snapshots(records))
