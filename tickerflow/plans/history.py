"""Versions of daily bars: what the archive said about a bar, and from which run date to which.

Every run archives the full history again, and some runs restate bars.  The
version table keeps each distinct state with its run dates, so a report can be
repeated as of any past day.  It is updated run by run: only the bars' current
versions meet the new snapshot, and a bar without a change stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.plans.archive import read_table_version, replace_table
from tickerflow.session import new_run_dir
from tickerflow.sources.archive import PRICE_VOLUME, snapshots
from tickerflow.sources.tables import read_table

VERSIONS_SCHEMA = (
    "symbol string, bar_date date, version int, valid_from date, valid_to date, "
    "open double, high double, low double, close double, volume bigint"
)
_BAR = ("symbol", "bar_date")


def bar_states(snaps: DataFrame) -> DataFrame:
    """One state for each bar and run date: the row of the greatest file name, then the greatest values."""
    return (
        snaps.where(F.col("bar_date").isNotNull() & F.col("run_date").isNotNull())
        .groupBy(*_BAR, "run_date").agg(F.max(F.struct("file_name", *PRICE_VOLUME)).alias("_s"))
        .select(*_BAR, "run_date", *[F.col(f"_s.{c}").alias(c) for c in PRICE_VOLUME])
    )


def extend_versions(versions: DataFrame, states: DataFrame) -> DataFrame:
    """The version table after the states of more run dates.

    States of run dates that the current version already covers change nothing,
    so run dates are applied in order, and applying one again does no harm.
    Both sides are bounded by the calendar for each bar.
    """
    values = F.struct(*PRICE_VOLUME)
    current = versions.where("valid_to is null")
    latest = current.select(*_BAR, F.col("version").alias("_version"), F.col("valid_from").alias("_since"), values.alias("_known"))
    by_run = Window.partitionBy(*_BAR).orderBy("run_date")
    fresh = (
        states.join(latest, list(_BAR), "left")
        .where(F.col("_since").isNull() | (F.col("run_date") > F.col("_since")))
        .withColumn("_before", F.coalesce(F.lag(values).over(by_run), F.col("_known")))
        .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
        .withColumn("version", (F.coalesce("_version", F.lit(0)) + F.row_number().over(by_run)).cast("int"))
        .select(*_BAR, "version", F.col("run_date").alias("valid_from"),
                F.lead("run_date").over(by_run).alias("valid_to"), *PRICE_VOLUME)
    )
    ends = fresh.groupBy(*_BAR).agg(F.min("valid_from").alias("_end"))
    closed = versions.join(ends, list(_BAR), "left").withColumn("valid_to", F.coalesce("valid_to", "_end")).drop("_end")
    return closed.unionByName(fresh)


def update_versions(spark: SparkSession, path: str, snaps: DataFrame) -> DataFrame:
    """Bring the version table at ``path`` up to date with archive snapshots and return it."""
    known = read_table_version(spark, path, VERSIONS_SCHEMA)
    replace_table(extend_versions(known, bar_states(snaps)).select(*known.columns), path)
    return read_table_version(spark, path, VERSIONS_SCHEMA)


def bars_as_of(versions: DataFrame, day) -> DataFrame:
    """The archive's bars as they were known on ``day``."""
    day = F.lit(str(day)).cast("date")
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def bar_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each daily bar, from all archived run dates."""
    snaps = snapshots(read_table(spark, root, "archive_records"))
    return update_versions(spark, new_run_dir(spark, "bar_versions"), snaps)
