"""Intraday publish jobs: stored responses to keyed binary messages.

Two variants differ only in their time filter.  The live poller publishes
the trailing 40 minutes before each poll; the scheduled batch publishes every
bar dated up to the poll's calendar date.  ``as_of`` is the poll time, taken
per response from ``received_at`` unless the caller fixes one for the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.codec_udfs import encode_record_columns
from tickerflow.functions.expressions import message_id, ntz_micros, wall_clock
from tickerflow.operators.records import INTRADAY_KEYS, reject_reason, split_valid, to_records
from tickerflow.schemas import EXCHANGE_TZ, RECORD_COLUMNS
from tickerflow.sources.responses import INTRADAY, response_bars
from tickerflow.sources.tables import read_table

LOOKBACK_MINUTES = 40


def trailing_window(as_of: F.Column, lookback_minutes: int = LOOKBACK_MINUTES) -> F.Column:
    """as_of - lookback < dateTime <= as_of (the lower bound is open)."""
    t = F.col("dateTime")
    return (t > as_of - F.expr(f"INTERVAL {lookback_minutes} MINUTES")) & (t <= as_of)


def through_date(as_of: F.Column) -> F.Column:
    """Calendar date of dateTime on or before that of as_of, written as a
    bound on the timestamp so it can be pushed down."""
    next_midnight = F.date_add(F.to_date(as_of), 1).cast("timestamp_ntz")
    return F.col("dateTime") < next_midnight


def _intraday_bars(spark: SparkSession, root: str, as_of: dt.datetime | None, symbols: list[str] | None,
                   interval: str | None = None):
    bars = response_bars(spark, root, INTRADAY)
    if symbols:
        bars = bars.where(F.col("metadata")["2. Symbol"].isin(*symbols))
    if interval:
        bars = bars.where(F.col("metadata")["4. Interval"] == interval)
    poll = (F.lit(str(as_of)).cast("timestamp_ntz") if as_of is not None
            else wall_clock("received_at", EXCHANGE_TZ))
    return bars.withColumn("_as_of", poll)


def to_messages(records: DataFrame) -> DataFrame:
    """Records to messages: id ``<symbol>@<timestamp>``, Avro payload,
    ``uniqueId`` attribute, published at the response's receive time."""
    key = message_id("symbol", "timestamp")
    return records.select(
        key.alias("key"),
        encode_record_columns(*[F.col(c) for c in RECORD_COLUMNS]).alias("value"),
        F.create_map(F.lit("uniqueId"), key).alias("attributes"),
        F.col("received_at").alias("publish_time"),
    )


def publish_messages(spark: SparkSession, root: str, time_filter, as_of=None, symbols=None, interval=None):
    """(messages, rejects) for intraday responses under ``time_filter``,
    optionally for some symbols and one bar interval, with a fixed poll time
    ``as_of`` (New York wall clock) instead of each response's receive time."""
    bars = _intraday_bars(spark, root, as_of, symbols, interval)
    valid, rejects = split_valid(bars, reject_reason(F.col("metadata"), INTRADAY_KEYS, optional=("interval",)))
    kept = valid.where(time_filter(F.col("_as_of")))
    records = to_records(kept, INTRADAY_KEYS, "received_at")
    rejects = rejects.select("response_id", "pos", "dateTime", "reason")
    return to_messages(records), rejects


def intraday_publish_job(spark: SparkSession, root: str, as_of=None, symbols=None, interval=None) -> DataFrame:
    """Messages for the bars of the trailing 40 minutes of each poll."""
    return publish_messages(spark, root, trailing_window, as_of, symbols, interval)[0]


def intraday_batch_publish_job(spark: SparkSession, root: str, as_of=None, symbols=None,
                               interval=None) -> DataFrame:
    """Messages for every bar dated up to the poll's calendar date."""
    return publish_messages(spark, root, through_date, as_of, symbols, interval)[0]


def publish_gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Polls whose published bars miss minutes of their trailing window that the provider
    served to a later poll of the symbol, with those minutes.

    Served minutes are reduced to the last poll that got them, and packed by symbol and a span
    as long as the window.  A window reaches into its own span and the one before, so each
    pack goes to two spans and every poll meets one pack by equality.
    """
    polls = read_table(spark, root, "publish_polls").withColumn("_as_of", wall_clock("polled_at", EXCHANGE_TZ))
    span = lambda t: F.floor(ntz_micros(t) / (LOOKBACK_MINUTES * 60_000_000))
    served = polls.select("symbol", "polled_at", F.explode("served").alias("t")).where(F.col("t").isNotNull()) \
        .groupBy("symbol", "t").agg(F.max("polled_at").alias("last_served"))
    packs = served.select("symbol", F.struct("t", "last_served").alias("bar"),
                          F.explode(F.array(span(F.col("t")), span(F.col("t")) + 1)).alias("_span")) \
        .groupBy("symbol", "_span").agg(F.collect_list("bar").alias("_bars"))
    low = F.col("_as_of") - F.expr(f"INTERVAL {LOOKBACK_MINUTES} MINUTES")
    due = F.filter("_bars", lambda bar: (bar["t"] > low) & (bar["t"] <= F.col("_as_of"))
                   & (bar["last_served"] > F.col("polled_at")))
    published = F.coalesce("published", F.array().cast("array<timestamp_ntz>"))
    missed = F.array_sort(F.array_except(F.transform(due, lambda bar: bar["t"]), published))
    return polls.withColumn("_span", span(F.col("_as_of"))).join(packs, ["symbol", "_span"]) \
        .select("poll_id", "symbol", "polled_at", missed.alias("missed")).where(F.size("missed") > 0) \
        .select("poll_id", "symbol", "polled_at", F.size("missed").alias("n_missed"), "missed")


def check_publish_gaps(spark: SparkSession, root: str) -> None:
    """Fail when any poll misses minutes that were served later."""
    rows = publish_gap_alerts(spark, root).orderBy("polled_at", "poll_id").limit(1000).collect()
    if rows:
        polls = ", ".join(f"{r.poll_id} ({r.symbol}: {r.n_missed})" for r in rows)
        raise RuntimeError(f"published bars have gaps in polls {polls}")


def append_to_topic(messages: DataFrame, topic_path: str) -> None:
    """Append messages to a topic kept as a folder of Parquet files."""
    messages.write.mode("append").parquet(topic_path)


def run_publish(spark: SparkSession, root: str, topic_path: str, rejects_path: str,
                batch: bool = False, as_of=None, symbols=None, interval=None) -> None:
    """Publish and quarantine in one run: messages appended to the topic,
    rejects appended with their reason."""
    time_filter = through_date if batch else trailing_window
    messages, rejects = publish_messages(spark, root, time_filter, as_of, symbols, interval)
    append_to_topic(messages, topic_path)
    rejects.write.mode("append").parquet(rejects_path)
