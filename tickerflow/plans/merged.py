"""Price histories merged from the archive, the topic and the stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.expressions import parse_bar_time
from tickerflow.plans.archive import read_table_version, replace_table
from tickerflow.plans.intraday import session_summary
from tickerflow.session import new_run_dir
from tickerflow.sources.archive import PRICE_VOLUME, daily_bars
from tickerflow.sources.responses import explode_bars, successful_responses
from tickerflow.sources.tables import read_table
from tickerflow.sources.topic import decode_records, valid_records

DAILY_SCHEMA = (
    "symbol string, bar_date date, open double, high double, low double, close double, volume bigint, "
    "source string, n_minutes bigint"
)
VALUES_SCHEMA = (
    "symbol string, bar_interval string, t timestamp_ntz, open double, high double, low double, close double, "
    "volume bigint, refreshed string, seen_at timestamp, in_topic boolean, in_responses boolean"
)
_BAR = ("symbol", "bar_interval", "t")


def complete_daily(archived: DataFrame, sessions: DataFrame) -> DataFrame:
    """Archived bars, and sessions for the days that the archive doesn't hold.

    An archived bar is taken whole, also where some of its values are null.  Both
    sides hold one row for each symbol and day.
    """
    prices = F.struct(*PRICE_VOLUME)
    old = archived.where("symbol is not null").select("symbol", "bar_date", prices.alias("_archived"))
    new = sessions.where("symbol is not null").select("symbol", F.col("day").alias("bar_date"), prices.alias("_session"), "n_bars")
    stored = F.col("_archived").isNotNull()
    return (
        old.join(new, ["symbol", "bar_date"], "full")
        .withColumn("_bar", F.coalesce("_archived", "_session"))
        .select("symbol", "bar_date", *[F.col(f"_bar.{c}").alias(c) for c in PRICE_VOLUME],
                F.when(stored, "archive").otherwise("intraday").alias("source"),
                F.when(~stored, F.col("n_bars")).alias("n_minutes"))
    )


def update_price_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Replace the daily history at ``path`` in one step by what archive and topic now say, and return it."""
    replace_table(complete_daily(daily_bars(spark, root), session_summary(spark, root)), path)
    return read_table_version(spark, path, DAILY_SCHEMA)


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """One daily price history for each symbol, up to the newest session."""
    return update_price_history(spark, root, new_run_dir(spark, "price_history"))


def topic_values(messages: DataFrame) -> DataFrame:
    """Bars of all messages that decode, repeated ids included."""
    return valid_records(decode_records(messages.select("value", "publish_time"))).select(
        "symbol", F.col("interval").alias("bar_interval"), parse_bar_time("timestamp").alias("t"), *PRICE_VOLUME,
        F.col("lastRefreshed").alias("refreshed"), F.col("publish_time").alias("seen_at"),
        F.lit(True).alias("in_topic"), F.lit(False).alias("in_responses"))


def response_values(responses: DataFrame) -> DataFrame:
    """Intraday bars of successful responses."""
    key = F.col("metadata").getItem
    return explode_bars(responses, "received_at", "metadata").select(
        key("2. Symbol").alias("symbol"), key("4. Interval").alias("bar_interval"), F.col("dateTime").alias("t"), *PRICE_VOLUME,
        key("3. Last Refreshed").alias("refreshed"), F.col("received_at").alias("seen_at"),
        F.lit(False).alias("in_topic"), F.lit(True).alias("in_responses"))


def merge_values(*parts: DataFrame) -> DataFrame:
    """One row for each distinct value of a bar, with its latest refresh and where it was seen.

    Merging is the same in any order and grouping, and merging a part twice
    changes nothing.  Copies collapse before they are shuffled.
    """
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return (
        rows.dropna(subset=[*_BAR, *PRICE_VOLUME, "refreshed", "seen_at"]).groupBy(*_BAR, *PRICE_VOLUME)
        .agg(F.max(F.struct("refreshed", "seen_at")).alias("_l"), F.max("in_topic").alias("in_topic"),
             F.max("in_responses").alias("in_responses"))
        .select(*_BAR, *PRICE_VOLUME, "_l.refreshed", "_l.seen_at", "in_topic", "in_responses")
    )


def current_bars(values: DataFrame) -> DataFrame:
    """The latest refreshed value of each bar, and how many values it had."""
    where = F.when(F.col("_t") & F.col("_r"), "both").when(F.col("_t"), "topic").otherwise("responses")
    return (
        values.groupBy(*_BAR)
        .agg(F.max(F.struct("refreshed", "seen_at", *PRICE_VOLUME)).alias("_b"), F.count("*").alias("n_versions"),
             F.max("in_topic").alias("_t"), F.max("in_responses").alias("_r"))
        .select(*_BAR, *[F.col(f"_b.{c}").alias(c) for c in PRICE_VOLUME], "_b.refreshed", "n_versions", where.alias("sources"))
    )


def update_intraday_history(spark: SparkSession, path: str, *parts: DataFrame) -> DataFrame:
    """Merge new values into the table at ``path`` and return the current bars."""
    known = read_table_version(spark, path, VALUES_SCHEMA)
    replace_table(merge_values(known, *parts), path)
    return current_bars(read_table_version(spark, path, VALUES_SCHEMA))


def intraday_history_job(spark: SparkSession, root: str) -> DataFrame:
    """One intraday history for each symbol and interval, from the topic and the stored responses."""
    return update_intraday_history(
        spark, new_run_dir(spark, "intraday_history"),
        topic_values(read_table(spark, root, "topic_messages")), response_values(successful_responses(spark, root)))
