"""Analytics over the message topic and its deduplicated one-minute bars.

Session-level queries group by (symbol, day); a session holds at most one
bar per minute, so window partitions on (symbol, day) are bounded however
hot a symbol is.  Per-message queries aggregate with partial (map-side)
aggregation and never collect a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions.codec_udfs import decode_payload
from tickerflow.functions.expressions import (
    epoch_micros_ntz,
    key_symbol,
    key_time_text,
    minutes_between,
    ntz_micros,
    parse_bar_time,
    parse_date,
    safe_ratio,
    seconds_between,
    wall_clock,
)
from tickerflow.schemas import EXCHANGE_TZ
from tickerflow.sources.tables import read_table
from tickerflow.sources.topic import topic_minute_bars, topic_records, valid_records

SESSION_MINUTES = 390


def by_session() -> Window:
    """Each session's bars in time order."""
    return Window.partitionBy("symbol", "day").orderBy("t")

BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def _minutes(spark: SparkSession, root: str) -> DataFrame:
    return topic_minute_bars(spark, root).select(
        "symbol", "t", F.to_date("t").alias("day"), "publish_time", *BAR_COLUMNS
    )


def _ohlcv_aggs(time_col: str = "t") -> list:
    return [
        F.min(F.struct(time_col, "open")).open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct(time_col, "close")).close.alias("close"),
        F.sum("volume").alias("volume"),
    ]


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Span, coverage and OHLCV of each symbol's session."""
    out = _minutes(spark, root).groupBy("symbol", "day").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count("*").alias("n_bars"), *_ohlcv_aggs()
    )
    return out.select(
        "symbol", "day", "first_t", "last_t", "n_bars",
        (F.col("n_bars") / F.lit(float(SESSION_MINUTES))).alias("coverage"),
        *BAR_COLUMNS,
    )


def vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average price of each session, typical price
    (high + low + close) / 3."""
    typical = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    out = _minutes(spark, root).groupBy("symbol", "day").agg(
        F.sum(F.col("volume") * typical).alias("_pv"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    )
    return out.select("symbol", "day", safe_ratio(F.col("_pv"), F.col("volume").cast("double")).alias("vwap"),
                      "volume", "n_bars")


def bucket_end(t: F.Column, width: str | int) -> F.Column:
    """End of the bucket (end - width, end] holding ``t``, ends aligned to
    midnight; ``daily`` gives the calendar date at 00:00."""
    if width == "daily":
        return F.to_date(t).cast("timestamp_ntz")
    minutes = int(width)
    if minutes <= 0 or 1440 % minutes:
        raise ValueError(f"unsupported bucket width {width!r}")
    step = minutes * 60 * 1_000_000
    micros = ntz_micros(t)
    # Round up to the next multiple of the width, in exact integer arithmetic.
    return epoch_micros_ntz(micros + F.pmod(-micros, F.lit(step)))


def resample(minutes: DataFrame, width: str | int) -> DataFrame:
    """OHLCV bars of a coarser width from minute bars; no empty bars."""
    return minutes.withColumn("bar_end", bucket_end(F.col("t"), width)).groupBy("symbol", "bar_end").agg(
        *_ohlcv_aggs(), F.count("*").alias("n_bars")
    )


def resample_bars(spark: SparkSession, root: str, width: str | int = 5) -> DataFrame:
    """Deduplicated minute bars aggregated to ``width`` minutes or ``daily``."""
    return resample(_minutes(spark, root), width)


def latest_bars(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Each symbol's ``n`` newest minute bars, rank 1 the newest.

    The rank filter becomes a window group limit: each map task keeps at most
    ``n`` rows per symbol before the shuffle, so a hot symbol ships ``n`` rows
    per task, not its whole history.
    """
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("t").desc()))
    return _minutes(spark, root).select("symbol", rank.alias("rank"), "t", *BAR_COLUMNS).where(
        F.col("rank") <= n
    )


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """sqrt of the summed squared log returns of consecutive minute closes."""
    prev = F.lag("close").over(by_session())
    r = F.when((prev > 0) & (F.col("close") > 0), F.log(F.col("close") / prev))
    rets = _minutes(spark, root).select("symbol", "day", r.alias("r"))
    out = rets.groupBy("symbol", "day").agg(
        F.count("r").alias("n_returns"), F.sum(F.col("r") * F.col("r")).alias("_ss")
    )
    return out.where(F.col("n_returns") > 0).select("symbol", "day", "n_returns", F.sqrt("_ss").alias("rv"))


def opening_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gap between each session's first open and the previous session's last
    close.  Sessions are aggregated first, so the per-symbol window runs over
    one row per day."""
    sessions = _minutes(spark, root).groupBy("symbol", "day").agg(
        F.min(F.struct("t", "open")).open.alias("first_open"),
        F.max(F.struct("t", "close")).close.alias("last_close"),
    )
    by_symbol = Window.partitionBy("symbol").orderBy("day")
    out = sessions.select(
        "symbol", "day",
        F.lag("day").over(by_symbol).alias("prev_day"),
        "first_open",
        F.lag("last_close").over(by_symbol).alias("prev_close"),
    ).where(F.col("prev_day").isNotNull())
    return out.withColumn("gap", safe_ratio(F.col("first_open"), F.col("prev_close")) - 1)


def minute_gaps(spark: SparkSession, root: str, open_label: str = "09:31", close_label: str = "16:00") -> DataFrame:
    """Runs of missing minute labels inside each session.

    One window over the session's present bars: the gap before each bar is
    measured from the previous bar (or the opening boundary), and the last bar
    also closes the gap up to the final label.
    """
    bars = _minutes(spark, root)
    first = F.to_timestamp_ntz(F.concat(F.col("day").cast("string"), F.lit(f" {open_label}:00")))
    last = F.to_timestamp_ntz(F.concat(F.col("day").cast("string"), F.lit(f" {close_label}:00")))
    in_session = bars.where((F.col("t") >= first) & (F.col("t") <= last)).select("symbol", "day", "t")
    minute = F.expr("INTERVAL 1 MINUTE")
    prev = F.coalesce(F.lag("t").over(by_session()), first - minute)
    nxt = F.lead("t").over(by_session())
    marked = in_session.select("symbol", "day", "t", prev.alias("_prev"), nxt.alias("_next"), last.alias("_last"))
    before = F.when(
        F.col("t") > F.col("_prev") + minute,
        F.struct((F.col("_prev") + minute).alias("gap_start"), (F.col("t") - minute).alias("gap_end")),
    )
    after = F.when(
        F.col("_next").isNull() & (F.col("t") < F.col("_last")),
        F.struct((F.col("t") + minute).alias("gap_start"), F.col("_last").alias("gap_end")),
    )
    gaps = marked.select("symbol", "day", F.explode(F.array_compact(F.array(before, after))).alias("g"))
    n_missing = (F.round(minutes_between(F.col("g.gap_end"), F.col("g.gap_start"))) + 1).cast("int")
    return gaps.select("symbol", "day", "g.gap_start", "g.gap_end", n_missing.alias("n_missing"))


def _all_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def _distinct_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Copies per (key, payload) with the payload decoded once.

    Exact redeliveries collapse in a partially aggregated count before the
    shuffle, and the shuffle spreads the decoding over all tasks."""
    msgs = _all_messages(spark, root).select("key", "value")
    pairs = msgs.groupBy("key", "value").agg(F.count("*").alias("_copies"))
    return pairs.withColumn("_rec", decode_payload(F.col("value")))


def duplicate_publication_stats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated publication and revised bars per symbol and day.

    Aggregated per key first (copies, distinct decoded tuples), then per
    (symbol, day), so a hot key is pre-aggregated before any shuffle."""
    decoded = _distinct_payloads(spark, root)
    tuple_ = F.when(
        F.col("_rec.reason").isNull(),
        F.struct(*[F.col(f"_rec.{c}").alias(c) for c in BAR_COLUMNS]),
    )
    per_key = decoded.groupBy("key").agg(
        F.sum("_copies").alias("_n"), F.count_distinct(tuple_).alias("_versions")
    )
    after = key_time_text("key")
    out = per_key.groupBy(
        key_symbol("key").alias("symbol"), parse_date(F.substring(after, 1, 10)).alias("day")
    ).agg(
        F.sum("_n").alias("n_messages"),
        F.count("*").alias("n_keys"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("n_revised_keys"),
    )
    return out.select("symbol", "day", "n_messages", "n_keys",
                      (F.col("n_messages") - F.col("n_keys")).alias("n_repeats"), "n_revised_keys")


def _lags(spark: SparkSession, root: str) -> DataFrame:
    msgs = _all_messages(spark, root).select("key", "publish_time")
    return msgs.withColumn("bar_time", parse_bar_time(key_time_text("key"))).where(
        F.col("bar_time").isNotNull()
    ).withColumn("_local", wall_clock("publish_time", EXCHANGE_TZ))


def late_messages(spark: SparkSession, root: str, horizon: float = 60.0) -> DataFrame:
    """Messages published more than ``horizon`` minutes after their bar."""
    rows = _lags(spark, root).withColumn("lag_minutes", minutes_between(F.col("_local"), F.col("bar_time")))
    return rows.where(F.col("lag_minutes") > horizon).select("key", "publish_time", "bar_time", "lag_minutes")


def publish_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile publication delay per bar
    date; the quantile sketch merges partial aggregates."""
    rows = _lags(spark, root).select(
        F.to_date("bar_time").alias("day"), seconds_between(F.col("_local"), F.col("bar_time")).alias("lag")
    )
    out = rows.groupBy("day").agg(
        F.count("*").alias("n"), F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return out.select("day", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def approx_distinct_keys_per_day(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Sketch estimates of distinct ids and symbols per bar date.

    HyperLogLog sketches (``hll_sketch_agg``) with 2^16 buckets: a relative
    standard error of about 0.4%, so a 2% error bound holds at five
    standard deviations; small sets stay in the sketch's exact sparse mode.
    Only the sketches are shuffled, and they can be stored and merged later
    with ``hll_union_agg``."""
    msgs = _all_messages(spark, root).select("key")
    rows = msgs.select(
        "key", key_symbol("key").alias("_sym"),
        parse_date(F.substring(key_time_text("key"), 1, 10)).alias("day"),
    ).where(F.col("day").isNotNull())
    out = rows.groupBy("day").agg(
        F.count("*").alias("n_messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).cast("double").alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_sym", lg_config_k)).cast("double").alias("approx_symbols"),
    )
    return out


def publisher_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages, distinct ids, missing ids and publish span per publisher and
    exchange-local publish date."""
    msgs = _all_messages(spark, root)
    rows = msgs.select(
        F.col("attributes")["publisher"].alias("publisher"),
        F.to_date(wall_clock("publish_time", EXCHANGE_TZ)).alias("day"),
        "key", "publish_time",
        F.when(F.map_contains_key("attributes", "uniqueId"), 0).otherwise(1).alias("_missing"),
    )
    return rows.groupBy("publisher", "day").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("key").alias("n_keys"),
        F.sum("_missing").cast("long").alias("n_missing_id"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )


def interval_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Message ids carried by records of more than one bar interval.

    Pre-aggregated per (key, payload) and per (key, interval), so the per-key
    list holds at most one entry per distinct interval."""
    decoded = _distinct_payloads(spark, root).where(F.col("_rec.reason").isNull())
    per_pair = decoded.groupBy("key", F.col("_rec.interval").alias("interval")).agg(F.sum("_copies").alias("_n"))
    per_key = per_pair.groupBy("key").agg(
        F.collect_list(F.struct(F.col("interval").isNull().alias("_null"), "interval")).alias("_iv"),
        F.sum("_n").alias("n_messages"),
    )
    return per_key.where(F.size("_iv") > 1).select(
        "key", F.transform(F.array_sort("_iv"), lambda s: s["interval"]).alias("intervals"), "n_messages"
    )


def unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Decoded stream symbols that match no listed ticker exactly, with the
    listed symbol they match after trimming and upper-casing."""
    records = valid_records(topic_records(spark, root)).select("symbol", "timestamp")
    tickers = read_table(spark, root, "tickers").select("symbol")
    unknown = records.join(tickers, "symbol", "left_anti").groupBy("symbol").agg(
        F.count("*").alias("n_records"), F.min("timestamp").alias("first_t"), F.max("timestamp").alias("last_t")
    )
    normalized = tickers.select(F.upper(F.trim("symbol")).alias("_norm"), F.col("symbol").alias("_listed"))
    suggestions = unknown.join(normalized, F.upper(F.trim(unknown["symbol"])) == normalized["_norm"], "left")
    return suggestions.groupBy("symbol", "n_records", "first_t", "last_t").agg(
        F.min("_listed").alias("suggestion")
    )
