"""Archive files that later files make superfluous.

Every run archives the full history again, so most files hold nothing that a
later one lacks.  The exceptions are bars that a later run restated, or that
fell out of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.sources.archive import PRICE_VOLUME, archive_run_date
from tickerflow.sources.tables import read_table

# What makes a bar value; nulls are equal.
_VERSION = ("symbol", "timestamp", *PRICE_VOLUME)


def latest_notifications(landed: DataFrame) -> DataFrame:
    """The newest notification of each object: ``file_name, event_type, size``."""
    return (
        landed.groupBy(F.concat("bucket", F.lit("/"), "name").alias("file_name"))
        .agg(F.max(F.struct("event_time", "event_id", "event_type", "size")).alias("_e"))
        .select("file_name", "_e.event_type", "_e.size")
    )


def superfluous_files(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Files whose every bar value also occurs in a later file that still exists.

    The last file that holds a value keeps it, so all listed files can go
    together.  Rows are shuffled once, by bar value: a value's group is as large
    as the number of files that repeat it, however hot its symbol.
    """
    told = latest_notifications(landed)
    rows = (
        records.where(F.col("file_name").endswith(".avro"))
        .select("file_name", archive_run_date("file_name").alias("run_date"), F.col("metadata.symbol").alias("symbol"),
                "timestamp", *PRICE_VOLUME)
        .where("run_date is not null")
        .join(told.where("event_type = 'OBJECT_DELETE'"), "file_name", "left_anti")
    )
    place = F.struct("run_date", "file_name")
    values = (
        rows.repartition(*_VERSION).dropDuplicates()
        .withColumn("_last", F.max(place).over(Window.partitionBy(*_VERSION)) == place)
    )
    return (
        values.groupBy("file_name", "run_date").agg(F.count("*").alias("n_bars"), F.max("_last").alias("_needed"))
        .where("not _needed").join(told, "file_name", "left")
        .select("file_name", "run_date", "n_bars", "size")
    )


def deletable_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Archive files that can be deleted without losing any bar value."""
    return superfluous_files(read_table(spark, root, "archive_records"), read_table(spark, root, "landed_files"))
