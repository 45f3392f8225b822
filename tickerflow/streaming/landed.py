"""Incremental conversion of landed archive files to staged Parquet.

Storage notifications are read as a stream.  Each micro-batch reads just the
objects it names, by path, so its cost grows with the new files and not with
the archive.  A ledger lists the converted objects:

    notifications -> finished .avro objects -> without those in the ledger
        -> read by path -> staged/ (batch_id, run_date, symbol) -> ledger/

Both tables have a folder for each ``batch_id``, replaced as a whole, the ledger's last, and readers take
only rows that it lists.  A batch that stopped half-way is therefore invisible,
and its repetition replaces what it left.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.plans.archive import AVRO, finished_objects, object_run_date, object_symbol, staged_columns
from tickerflow.schemas import METADATA_FIELDS, STOCK_RECORD
from tickerflow.sources.tables import read_table_stream

STAGED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + [T.StructField("record_symbol" if f == "symbol" else f, T.StringType()) for f in METADATA_FIELDS]
    + [T.StructField("timestamp", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")]
    + [T.StructField("volume", T.LongType())]
    + [T.StructField("run_date", T.DateType()), T.StructField("symbol", T.StringType()),
       T.StructField("batch_id", T.LongType())]
)
LEDGER_SCHEMA = "file_name string, found boolean, batch_id long"


def _paths(out: str) -> dict[str, str]:
    return {name: os.path.join(out, name) for name in ("staged", "ledger", "checkpoint")}


def _existing(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """The objects that are still there, by one listing of each folder."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = set()
    for folder in {name.rpartition("/")[0] for name in names}:
        path = hadoop.Path(f"{root}/{folder}")
        files = path.getFileSystem(conf)
        if files.exists(path):
            present.update(f"{folder}/{status.getPath().getName()}" for status in files.listStatus(path))
    return [name for name in names if name in present]


def read_avro_objects(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Records of the Avro objects ``names`` below ``root``, with their ``file_name``.

    No other file is listed or read.  Objects deleted since give no rows.
    """
    root = root.rstrip("/")
    there = _existing(spark, root, names)
    if not there:
        return spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType()), *STOCK_RECORD]))
    escaped = [re.sub(r"([\[\]{}*?\\])", r"\\\1", f"{root}/{name}") for name in there]
    rows = spark.read.format(AVRO).schema(STOCK_RECORD).load(escaped)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # The reported path may write the scheme in another way than ``root`` does.
    below = re.sub(r"^[a-z][a-z0-9+.-]*:/+", "/", root, flags=re.I)
    return rows.select(F.substring_index(path, below + "/", -1).alias("file_name"), *STOCK_RECORD.names)


def select_table_objects(spark: SparkSession, records: DataFrame, names: list[str]) -> DataFrame:
    """Records of the objects ``names`` from a table keyed by ``file_name``.

    The range of names reaches the scan, which skips files and row groups outside it.
    """
    wanted = spark.createDataFrame([(name,) for name in names], "file_name string")
    return records.where(F.col("file_name").between(min(names), max(names))).join(F.broadcast(wanted), "file_name")


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """Every object that a micro-batch handled, and whether it was still there."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_paths(out)["ledger"])
    except AnalysisException:  # nothing converted yet
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _replace_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    # Replacing one folder costs the same however many partitions are in it.
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "snappy")
        .partitionBy(*partitions).parquet(os.path.join(path, f"batch_id={batch_id}"))
    )


def make_batch_converter(archive: DataFrame | str, out: str):
    """The ``foreachBatch`` function that converts what a micro-batch of notifications names."""
    paths = _paths(out)

    def convert(notifications: DataFrame, batch_id: int) -> None:
        spark = notifications.sparkSession
        # Of this stream's own session: Spark looks the objects up in a few tasks, not in one for each of them.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
        done = read_ledger(spark, out).where(F.col("found") & (F.col("batch_id") != batch_id))
        named = finished_objects(notifications).join(done, "file_name", "left_anti")
        # One name for each new object of this batch, which also bounds what Spark has to list.
        names = sorted(r.file_name for r in named.collect())
        if not names:
            return
        if isinstance(archive, str):
            records = read_avro_objects(spark, archive, names)
            found = set(_existing(spark, archive.rstrip("/"), names))
        else:
            records = select_table_objects(spark, archive, names)
            found = set(names)
        _replace_batch(records.select(*staged_columns()), paths["staged"], batch_id, "run_date", "symbol")
        entries = spark.createDataFrame([(name, name in found) for name in names], "file_name string, found boolean")
        _replace_batch(entries.coalesce(1), paths["ledger"], batch_id)

    return convert


def start_landed_load(spark: SparkSession, notifications_path: str, archive: DataFrame | str, out: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start converting landed objects; returns the StreamingQuery.

    ``archive`` is the folder that holds the Avro objects as ``<bucket>/<name>``,
    or their records as a table keyed by ``file_name``.  ``out`` holds the staged
    rows, the ledger and the checkpoint, which belong together.
    """
    events = read_table_stream(spark, notifications_path, "landed_files", max_files_per_trigger)
    writer = (
        events.writeStream.option("checkpointLocation", _paths(out)["checkpoint"])
        .foreachBatch(make_batch_converter(archive, out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_landed_load(spark: SparkSession, notifications_path: str, archive: DataFrame | str, out: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Convert everything announced so far and stop."""
    query = start_landed_load(spark, notifications_path, archive, out, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def staged_view(spark: SparkSession, out: str) -> DataFrame:
    """Staged rows of converted objects, columns in record order."""
    try:
        rows = spark.read.schema(STAGED_SCHEMA).parquet(_paths(out)["staged"])
    except AnalysisException:  # nothing staged yet
        rows = spark.createDataFrame([], STAGED_SCHEMA)
    listed = read_ledger(spark, out).where("found").select("file_name", "batch_id")
    return rows.join(listed, ["file_name", "batch_id"], "left_semi").select(
        "run_date", F.coalesce("symbol", F.lit("")).alias("symbol"), "file_name",
        *[("record_symbol" if f == "symbol" else f) for f in METADATA_FIELDS],
        "timestamp", "open", "high", "low", "close", "volume")
