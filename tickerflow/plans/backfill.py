"""Messages for bars that the provider served but the topic never carried.

A poll that fails to publish loses its bars for good once they are older than
the lookback.  The stored responses still have them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.codec_udfs import encode_record_columns
from tickerflow.operators.records import reject_reason, split_valid, to_records
from tickerflow.schemas import INTRADAY_METADATA_KEYS, RECORD_COLUMNS
from tickerflow.sources.responses import explode_bars, successful_responses
from tickerflow.sources.tables import read_table

_ORIGIN = ("response_id", "received_at", "pos")


def missing_messages(spark: SparkSession, root: str, topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects): one message for each one-minute bar whose id no message of ``topic`` has.

    Of several bars with one id, that of the latest response counts.  Ids are
    compared before anything is encoded, so the work is that of the gap.
    """
    responses = successful_responses(spark, root).where(F.col("metadata")["4. Interval"] == "1min")
    bars = explode_bars(responses, "response_id", "received_at", "metadata")
    valid, rejects = split_valid(bars, reject_reason(F.col("metadata"), INTRADAY_METADATA_KEYS))
    records = to_records(valid, INTRADAY_METADATA_KEYS, *_ORIGIN).withColumn("key", F.concat("symbol", F.lit("@"), "timestamp"))
    missing = records.join(topic.select("key"), "key", "left_anti")
    latest = missing.groupBy("key").agg(
        F.max(F.struct("received_at", "response_id", (-F.col("pos")).alias("_listed"), *RECORD_COLUMNS)).alias("_r"))
    messages = latest.select(
        "key", encode_record_columns(*[F.col(f"_r.{c}") for c in RECORD_COLUMNS]).alias("value"),
        F.create_map(F.lit("uniqueId"), "key").alias("attributes"), F.col("_r.received_at").alias("publish_time"))
    return messages, rejects.select("response_id", "pos", "dateTime", "reason")


def topic_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """The messages that would complete the topic."""
    return missing_messages(spark, root, read_table(spark, root, "topic_messages"))[0]


def run_backfill(spark: SparkSession, root: str, topic_path: str, rejects_path: str) -> None:
    """Append the missing messages to the topic at ``topic_path``; a second run appends none."""
    messages, rejects = missing_messages(spark, root, spark.read.parquet(topic_path))
    messages.write.mode("append").parquet(topic_path)
    # Every run judges all stored responses, so its rejects replace the last ones.
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(rejects_path)
