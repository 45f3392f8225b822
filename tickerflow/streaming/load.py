"""Streaming load of the message topic into the cell store and symbol tables.

Plan of one streaming query:

    topic (file stream) -> foreachBatch:
         earliest copy of each id in the batch, decoded once (persisted)
           survivors/  each of them, with decode outcome
           cells/      cell log (append-only), a wide row of cells for each decoded record
           routed/     rows of listed symbols, clustered by route
           rejects/    undecodable copies with the payload

The stream keeps no state of its own, so its memory doesn't grow with the ids
it has seen.  Which copy of an id counts, the earliest published, is settled
among the written copies: by readers, and for good by ``compact``, which
merges what has come since its last run into a base with one row per id.  Both
go by the day in the id, so a copy that arrives weeks late touches one old day
and still wins if it was published first.

Each sink partition is keyed by ``batch_id`` and written with dynamic
overwrite, so a micro-batch replayed after a failure rewrites exactly its own
partitions.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.expressions import key_time_text, parse_date
from tickerflow.operators.cells import METADATA_FAMILY, RECORD_FAMILY, VALUE_FIELDS, current_row_cells, records_to_rows
from tickerflow.operators.routing import parse_symbols, route
from tickerflow.operators.warehouse import to_warehouse_json
from tickerflow.schemas import METADATA_FIELDS, PRICE_FIELDS, RECORD_COLUMNS, STOCK_RECORD
from tickerflow.sources.manifest import entries, publish_manifest, read_manifest
from tickerflow.sources.tables import read_table_stream
from tickerflow.sources.topic import decode_records, earliest_per_key

WINDOW = "5 seconds"
SINKS = ("survivors", "cells", "routed", "rejects")
#: Micro-batches in a folder of a log, so that readers needn't list what is long compacted.
SPAN = 256

_COPY = {"day": T.StringType(), "key": T.StringType(), "publish_time": T.TimestampType(), "payload_hash": T.LongType()}
_RECORD = {c: T.DoubleType() if c in PRICE_FIELDS else T.LongType() if c == "volume" else T.StringType() for c in RECORD_COLUMNS}
SINK_SCHEMAS = {
    sink: T.StructType([T.StructField(name, kind) for name, kind in {**_COPY, **columns}.items()])
    for sink, columns in {
        "survivors": {"value": T.BinaryType()},
        "cells": {"row_key": T.StringType(), **{
            family: T.StructType([T.StructField(f, T.StringType()) for f in fields])
            for family, fields in ((RECORD_FAMILY, VALUE_FIELDS), (METADATA_FAMILY, METADATA_FIELDS))}},
        "routed": {"route": T.StringType(), "window_start": T.TimestampType(), "window_end": T.TimestampType(), **_RECORD},
        "rejects": {"value": T.BinaryType(), "reason": T.StringType()},
    }.items()
}


def _paths(out: str) -> dict[str, str]:
    return {name: os.path.join(out, name) for name in SINKS + ("checkpoint", "base", "manifest")}


def _write_batch(frame: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    (
        frame.withColumn("span", F.lit(batch_id // SPAN)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "span", "batch_id").parquet(path)
    )


def make_batch_writer(out: str, spec: str, symbols: list[str] | None, window: str = WINDOW,
                      tickers: DataFrame | None = None, compact_every: int | None = None):
    paths = _paths(out)

    def write(messages: DataFrame, batch_id: int) -> None:
        copies = earliest_per_key(messages).withColumn("payload_hash", F.xxhash64("value")).withColumn(
            "day", F.coalesce(parse_date(F.substring(key_time_text("key"), 1, 10)).cast("string"), F.lit("none")))
        decoded = decode_records(copies).persist()
        copy = ("day", "key", "publish_time", "payload_hash")
        try:
            _write_batch(decoded.select(*copy, "value"), paths["survivors"], batch_id)
            valid = decoded.where(F.col("reason").isNull())
            _write_batch(records_to_rows(valid, *copy), paths["cells"], batch_id)
            routed = route(valid, spec, symbols, tickers).withColumn("_w", F.window("publish_time", window))
            routed = routed.select(*copy, "route", F.col("_w.start").alias("window_start"),
                                   F.col("_w.end").alias("window_end"), *RECORD_COLUMNS)
            # One table clustered by route: a symbol's table is a filter that
            # Parquet statistics prune, without a folder per symbol and batch.
            _write_batch(routed.repartition("route").sortWithinPartitions("route"), paths["routed"], batch_id)
            rejects = decoded.where(F.col("reason").isNotNull()).select(*copy, "value", "reason")
            _write_batch(rejects, paths["rejects"], batch_id)
        finally:
            decoded.unpersist()
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact(messages.sparkSession, out)

    return write


def start_stream_load(spark: SparkSession, topic_path: str, out: str, spec: str = "stock",
                      symbols: str | list[str] | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None, tickers: DataFrame | None = None,
                      compact_every: int | None = 360):
    """Start the topic load; returns the StreamingQuery.  ``out`` holds the
    checkpoint and every sink; rerunning with the same ``out`` resumes.

    Records route to ``symbols`` when given, else to every symbol of
    ``tickers`` (else to every symbol).  The logs are compacted after every
    ``compact_every`` micro-batches, an hour's worth by default."""
    listed = parse_symbols(symbols)
    messages = read_table_stream(spark, topic_path, "topic_messages", max_files_per_trigger)
    writer = (
        messages.select("key", "publish_time", "value").writeStream
        .option("checkpointLocation", _paths(out)["checkpoint"])
        .foreachBatch(make_batch_writer(out, spec, listed, tickers=tickers, compact_every=compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_stream_load(spark: SparkSession, topic_path: str, out: str, spec: str = "stock",
                    symbols: str | list[str] | None = None, max_files_per_trigger: int | None = None,
                    tickers: DataFrame | None = None) -> None:
    """Process everything on the topic now and stop."""
    query = start_stream_load(spark, topic_path, out, spec, symbols, True, max_files_per_trigger, tickers)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------- base and newer batches

class _Logs:
    """What the load has written so far: a base by day, and the micro-batches since.

    Only finished micro-batches count, so nobody sees one that has reached some of the sinks.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.paths = spark, _paths(out)
        self.number, state = read_manifest(spark, self.paths["manifest"])
        self.settled_to, self.days = state.get("settled_to", -1), state.get("days", {})
        commits = entries(spark, os.path.join(self.paths["checkpoint"], "commits"))
        self.newest = max((int(name) for name in commits if name.isdigit()), default=-1)
        # The days that newer batches touch; without a base, all are open and needn't be known.
        self.open_days = [r.day for r in self.newer("survivors").select("day").distinct().collect()] if self.days else None

    def newer(self, sink: str) -> DataFrame:
        """Rows of the micro-batches that aren't in the base."""
        path, schema = self.paths[sink], SINK_SCHEMAS[sink]
        spans = [name for name in entries(self.spark, path)
                 if name.startswith("span=") and int(name[5:]) >= (self.settled_to + 1) // SPAN]
        if not spans:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema, T.StructField("span", T.LongType()), T.StructField("batch_id", T.LongType())]))
        rows = rows.option("basePath", path).parquet(*[os.path.join(path, name) for name in spans])
        return rows.where(F.col("batch_id").between(self.settled_to + 1, self.newest)).select(*schema.names)

    def base(self, sink: str, open_days: bool) -> DataFrame:
        """Rows of the base, of the days that newer batches touch or of the others."""
        path, schema = os.path.join(self.paths["base"], sink), SINK_SCHEMAS[sink]
        wanted = {day: run for day, run in self.days.items() if (day in self.open_days) == open_days}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema, T.StructField("run", T.StringType())])).option("basePath", path) \
            .parquet(*[os.path.join(path, f"run={run}") for run in sorted(set(wanted.values()))])
        return rows.where(F.concat_ws("/", "run", "day").isin([f"{run}/{day}" for day, run in wanted.items()])).select(*schema.names)

    def unsettled(self, sink: str) -> DataFrame:
        """All rows of the open days, whichever copy of an id they come from."""
        return self.base(sink, True).unionByName(self.newer(sink)) if self.days else self.newer(sink)

    def resolved(self, sink: str) -> DataFrame:
        """Rows of the open days that come from the earliest copy of their id, each once."""
        if not self.days and self.newest == self.settled_to + 1:
            # A micro-batch writes one copy of each id, so a single one is settled as it is.
            return self.newer(sink).where(F.col("key").isNotNull() | F.lit(sink == "survivors"))
        first = self.unsettled("survivors").groupBy("key").agg(
            F.min(F.struct("publish_time", "value", "payload_hash", "day")).alias("_s"))
        if sink == "survivors":
            return first.select("_s.day", "key", "_s.publish_time", "_s.payload_hash", "_s.value")
        copy = ["key", "publish_time", "payload_hash"]
        rows = self.unsettled(sink).join(first.select("key", "_s.publish_time", "_s.payload_hash"), copy, "left_semi")
        # A copy that was delivered twice wrote its rows twice.  Filters on a route reach the scan.  The columns
        # of the join are among these, so that its rows needn't be shuffled again.
        return rows.dropDuplicates([*copy, "route"] if sink == "routed" else copy).select(*SINK_SCHEMAS[sink].names)

    def current(self, sink: str) -> DataFrame:
        return self.base(sink, False).unionByName(self.resolved(sink)) if self.days else self.resolved(sink)


def compact(spark: SparkSession, out: str) -> None:
    """Merge the micro-batches since the last call into the base.

    Only days that they touch are written, to new folders; a manifest then
    replaces the old ones in one step.  Stopped at any point before that, it
    has changed nothing.  Superseded folders stay until the platform expires them.
    """
    logs = _Logs(spark, out)
    if logs.newest <= logs.settled_to:
        return
    run = uuid.uuid4().hex
    days = [r.day for r in logs.newer("survivors").select("day").distinct().collect()]
    for sink in SINKS:
        rows = logs.resolved(sink).hint("rebalance", "day")
        if sink == "routed":
            rows = rows.sortWithinPartitions("day", "route")
        rows.write.partitionBy("day").parquet(os.path.join(logs.paths["base"], sink, f"run={run}"))
    publish_manifest(spark, logs.paths["manifest"], logs.number + 1,
                     {"settled_to": logs.newest, "days": {**logs.days, **dict.fromkeys(days, run)}})


# ------------------------------------------------------------------------ views

def routed_view(spark: SparkSession, out: str) -> DataFrame:
    """Rows of the per-symbol tables, one per key."""
    return _Logs(spark, out).current("routed").select(
        "route", "key", "publish_time", "window_start", "window_end", *RECORD_COLUMNS)


def symbol_table(spark: SparkSession, out: str, spec: str, symbol: str) -> DataFrame:
    """The table ``<spec>_<symbol>``: the routed rows of that route."""
    return routed_view(spark, out).where(F.col("route") == f"{spec}_{symbol}")


def register_symbol_tables(spark: SparkSession, out: str, spec: str) -> list[str]:
    """Make every symbol's table known to the session as ``<spec>_<symbol>``; returns the new names.

    The tables are views of one table, ``<spec>_all_symbols``, which each call
    brings up to date.  Their filter reaches its scan.
    """
    rows = routed_view(spark, out).where(F.startswith(F.col("route"), F.lit(f"{spec}_")))
    rows.createOrReplaceTempView(f"`{spec}_all_symbols`")
    known = {r.viewName for r in spark.sql("SHOW VIEWS").collect()}
    # One name for each symbol, so the list is as short as the list of tickers.
    found = {r.route.lower(): r.route for r in rows.select("route").distinct().collect()}
    new = sorted(name for lower, name in found.items() if lower not in {k.lower() for k in known})
    for name in new:
        quoted, text = name.replace("`", "``"), name.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{quoted}` AS SELECT * FROM `{spec}_all_symbols` WHERE route = '{text}'")
    return new


def rejects_view(spark: SparkSession, out: str) -> DataFrame:
    return _Logs(spark, out).current("rejects").select("key", "publish_time", "value", "reason")


def cells_view(spark: SparkSession, out: str) -> DataFrame:
    """Current value of every cell that the counting copies of all ids wrote."""
    return current_row_cells(_Logs(spark, out).current("cells"))


def warehouse_rows_view(spark: SparkSession, out: str) -> DataFrame:
    """Routed records as warehouse JSON rows of the stock-record schema."""
    rows = routed_view(spark, out).withColumn("metadata", F.struct(*METADATA_FIELDS))
    return to_warehouse_json(rows, STOCK_RECORD, "route", "key")
