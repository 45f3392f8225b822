"""Streaming five-minute bars and latest quotes from the message topic.

State is kept per (symbol, day) of the message id, with
``applyInPandasWithState``.  A group's state holds the earliest copy of each
of its ids (one session: at most one id per minute), so state per group is
bounded by the calendar and a hot symbol spreads over its days.  Whenever a group sees messages it
re-derives its bars from its surviving copies and emits them; late copies
therefore update their bucket and an earlier-published copy replaces a
survivor, exactly as in batch.

Emitted rows are partial bars, appended with their ``batch_id`` to a rollup
log.  A bucket's current bar merges the latest partial of every group that
feeds it (open of the earliest bar, close of the latest, extremes and sums).
The newest bar of each bucket is carried along, so the latest quote is a
per-symbol maximum over current buckets.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickerflow.functions import avro_codec
from tickerflow.functions.expressions import key_symbol, key_time_text, parse_date
from tickerflow.sources.tables import read_table_stream


BUCKET_MINUTES = 5

COPIES_SCHEMA = "keys array<string>, publish_times array<timestamp>, payloads array<binary>"
STATE_SCHEMA = f"{COPIES_SCHEMA}, emitted array<struct<symbol: string, bar_end: timestamp_ntz>>"
PARTIAL_SCHEMA = (
    "group_symbol string, group_day date, symbol string, bar_end timestamp_ntz, "
    "first_t timestamp_ntz, open double, high double, low double, last_t timestamp_ntz, close double, "
    "volume bigint, n_bars bigint, last_open double, last_high double, last_low double, "
    "last_volume bigint, last_publish_time timestamp"
)
_COLUMNS = [c.split()[0] for c in PARTIAL_SCHEMA.split(", ")]
_INDEX = {name: i for i, name in enumerate(avro_codec.RECORD_FIELDS)}


def field(record: tuple, name: str):
    return record[_INDEX[name]]


def merged_copies(stored: Iterable[tuple], frames: Iterable[pd.DataFrame]) -> dict[str, tuple]:
    """The earliest (publish_time, payload) of each id among stored and new copies."""
    best = {k: (pd.Timestamp(t), bytes(p)) for k, t, p in stored}
    for frame in frames:
        for k, t, p in zip(frame["key"], frame["publish_time"], frame["value"]):
            cand = (pd.Timestamp(t), bytes(p))
            if k not in best or cand < best[k]:
                best[k] = cand
    return best


def minute_records(copies: dict[str, tuple]) -> Iterator[tuple]:
    """(bar time, record, publish_time) of every copy that holds a valid one-minute bar, by id."""
    keys = sorted(copies)
    records, _ = avro_codec.decode_batch([copies[k][1] for k in keys])
    for k, record in zip(keys, records):
        published = copies[k][0]
        if record is None or field(record, "interval") != "1min":
            continue
        text = field(record, "timestamp")
        t = pd.to_datetime(text, format="ISO8601", errors="coerce") if _is_bar_time(text) else pd.NaT
        if not pd.isna(t):
            yield t, record, published


def _bucket_state(group_key, frames, state):
    """Merge new copies into the group's earliest-copy state and emit the
    group's current contribution to every record bucket it feeds.

    Groups follow the message id; bars follow the decoded record, whose
    symbol and time may differ from the id.  A group therefore emits one
    partial bar per (record symbol, record bucket), and a zero-bar row for a
    bucket it fed before but feeds no longer.
    """
    group_symbol, group_day = group_key
    keys, times, payloads, previous = state.get if state.exists else ([], [], [], [])
    best = merged_copies(zip(keys, times, payloads), frames)
    emitted = {(e["symbol"], pd.Timestamp(e["bar_end"])) for e in previous}

    step = pd.Timedelta(minutes=BUCKET_MINUTES)
    buckets: dict[tuple, list] = {}
    for t, rec, published in minute_records(best):
        buckets.setdefault((field(rec, "symbol"), t.ceil(step)), []).append((t, rec, published))

    rows = []
    for (symbol, bar_end), bars in buckets.items():
        bars.sort(key=lambda b: b[0])
        first, last = bars[0], bars[-1]
        rows.append({
            "group_symbol": group_symbol, "group_day": group_day, "symbol": symbol, "bar_end": bar_end,
            "first_t": first[0], "open": first[1][_INDEX["open"]],
            "high": max(b[1][_INDEX["high"]] for b in bars), "low": min(b[1][_INDEX["low"]] for b in bars),
            "last_t": last[0], "close": last[1][_INDEX["close"]],
            "volume": sum(b[1][_INDEX["volume"]] for b in bars), "n_bars": len(bars),
            "last_open": last[1][_INDEX["open"]], "last_high": last[1][_INDEX["high"]],
            "last_low": last[1][_INDEX["low"]], "last_volume": last[1][_INDEX["volume"]],
            "last_publish_time": last[2],
        })
    for symbol, bar_end in emitted - set(buckets):
        rows.append({"group_symbol": group_symbol, "group_day": group_day, "symbol": symbol,
                     "bar_end": bar_end, "n_bars": 0})
    keys = sorted(best)
    state.update((
        keys, [best[k][0].to_pydatetime() for k in keys], [best[k][1] for k in keys],
        [(s, e.to_pydatetime()) for s, e in buckets],
    ))
    if rows:
        yield pd.DataFrame(rows, columns=_COLUMNS)


def _is_bar_time(text: str) -> bool:
    """``yyyy-MM-ddTHH:mm`` with optional ``:ss``, as record times are written."""
    if len(text) not in (16, 19) or text[10] != "T":
        return False
    digits = text[:4] + text[5:7] + text[8:10] + text[11:13] + text[14:16] + text[17:19]
    return digits.isdigit() and text[4] == "-" and text[7] == "-" and text[13] == ":" and (
        len(text) == 16 or text[16] == ":")


def start_rollup(spark: SparkSession, topic_path: str, out: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    return start_grouped(spark, topic_path, out, _bucket_state, PARTIAL_SCHEMA, STATE_SCHEMA, "rollup",
                         available_now, max_files_per_trigger)


def start_grouped(spark: SparkSession, topic_path: str, out: str, update: Callable, partial_schema: str,
                  state_schema: str, log: str, available_now: bool, max_files_per_trigger: int | None):
    """Run ``update`` over the messages of each id's (symbol, day) with state, and append what
    it emits to the folder ``log`` under ``out``, by ``batch_id``."""
    messages = read_table_stream(spark, topic_path, "topic_messages", max_files_per_trigger)
    keyed = messages.select(
        F.coalesce(key_symbol("key"), F.col("key")).alias("_symbol"),
        parse_date(F.substring(key_time_text("key"), 1, 10)).alias("_day"),
        "key", "publish_time", "value",
    )
    rolled = keyed.groupBy("_symbol", "_day").applyInPandasWithState(
        update, partial_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(out, log)))

    writer = rolled.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_rollup(spark: SparkSession, topic_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    query = start_rollup(spark, topic_path, out, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_buckets(spark: SparkSession, out: str) -> DataFrame:
    """Current bar of every record bucket: each group's latest contribution,
    merged across the groups that feed the bucket."""
    log = spark.read.parquet(os.path.join(out, "rollup"))
    values = [c for c in log.columns if c not in ("group_symbol", "group_day", "symbol", "bar_end", "batch_id")]
    latest = log.groupBy("group_symbol", "group_day", "symbol", "bar_end").agg(
        F.max(F.struct("batch_id", *values)).alias("_r")
    ).select("symbol", "bar_end", "_r.*").where(F.col("n_bars") > 0)
    return latest.groupBy("symbol", "bar_end").agg(
        F.min(F.struct("first_t", "open")).open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("last_t", "close")).close.alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
        F.max(F.struct("last_t", "last_open", "last_high", "last_low", "close", "last_volume",
                       "last_publish_time")).alias("_last"),
    ).select("symbol", "bar_end", "open", "high", "low", "close", "volume", "n_bars",
             F.col("_last.last_t").alias("last_t"), F.col("_last.last_open").alias("last_open"),
             F.col("_last.last_high").alias("last_high"), F.col("_last.last_low").alias("last_low"),
             F.col("_last.close").alias("last_close"), F.col("_last.last_volume").alias("last_volume"),
             F.col("_last.last_publish_time").alias("last_publish_time"))


def rollup_view(spark: SparkSession, out: str) -> DataFrame:
    return current_buckets(spark, out).select(
        "symbol", "bar_end", "open", "high", "low", "close", "volume", "n_bars"
    )


def latest_quote_view(spark: SparkSession, out: str) -> DataFrame:
    """Newest bar per symbol; an older bar never replaces a newer one."""
    buckets = current_buckets(spark, out)
    latest = buckets.groupBy("symbol").agg(F.max(F.struct(
        "last_t", "last_open", "last_high", "last_low", "last_close", "last_volume", "last_publish_time"
    )).alias("_q"))
    return latest.select(
        "symbol", F.col("_q.last_t").alias("t"), F.col("_q.last_open").alias("open"),
        F.col("_q.last_high").alias("high"), F.col("_q.last_low").alias("low"),
        F.col("_q.last_close").alias("close"), F.col("_q.last_volume").alias("volume"),
        F.col("_q.last_publish_time").alias("publish_time"),
    )
