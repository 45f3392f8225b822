"""The message topic: deduplication, decoding and minute bars.

Every topic query starts from the same three steps:

1. **Dedup** - per message id (``key``) the copy with the earliest
   ``publish_time`` survives, ties to the smaller payload bytes.  This is a
   ``min`` over a struct, so Spark combines partially on the map side before
   the shuffle on ``key``; a hot symbol spreads over many keys and a hot key
   is collapsed before it is shuffled.
2. **Decode** - only survivors are decoded (an Arrow-batched pandas UDF), so
   the Python step sees each id once.
3. **Minute bars** - decoded survivors with interval ``1min`` and a valid
   bar time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.codec_udfs import decode_payload
from tickerflow.functions.expressions import parse_bar_time
from tickerflow.schemas import RECORD_COLUMNS
from tickerflow.sources.tables import read_table


def earliest_per_key(messages: DataFrame) -> DataFrame:
    """Survivor of each message id: earliest publish_time, then smaller value.

    Returns ``key, publish_time, value``.
    """
    return (
        messages.groupBy("key")
        .agg(F.min(F.struct("publish_time", "value")).alias("_first"))
        .select("key", "_first.publish_time", "_first.value")
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Add the decoded record fields and a ``reason`` column (null when the
    payload is exactly one valid record) to a frame with a ``value`` column."""
    decoded = messages.withColumn("_rec", decode_payload(F.col("value")))
    others = [c for c in messages.columns]
    return decoded.select(*others, F.col("_rec.reason").alias("reason"),
                          *[F.col(f"_rec.{c}").alias(c) for c in RECORD_COLUMNS])


def decoded_survivors(messages: DataFrame) -> DataFrame:
    """Survivors with their decode outcome: ``key, publish_time, value,
    reason`` and the flat record fields (null when rejected)."""
    return decode_records(earliest_per_key(messages))


def valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def minute_bars(records: DataFrame) -> DataFrame:
    """Decoded records of interval ``1min`` with their bar time ``t``."""
    return (
        records.where(F.col("interval") == "1min")
        .withColumn("t", parse_bar_time("timestamp"))
        .where(F.col("t").isNotNull())
    )


def topic_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, decoded one-minute bars of the topic table under ``root``."""
    messages = read_table(spark, root, "topic_messages").select("key", "publish_time", "value")
    return minute_bars(valid_records(decoded_survivors(messages)))


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated survivors of the topic with decode outcome."""
    messages = read_table(spark, root, "topic_messages").select("key", "publish_time", "value")
    return decoded_survivors(messages)
