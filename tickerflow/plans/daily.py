"""Analytics over the daily bar series of the archive.

All queries start from ``daily_bars``: one bar per (symbol, date) taken from
the most recent archived snapshot.  Per-symbol windows are partitioned by
symbol and ordered by date; after the daily resolution a symbol holds at most
one row per calendar day, so no window partition grows with the raw data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions.expressions import safe_ratio
from tickerflow.operators import indicators
from tickerflow.sources.archive import daily_bars, snapshots
from tickerflow.sources.tables import read_table
from tickerflow.sources.topic import topic_minute_bars




def by_symbol() -> Window:
    """Each symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("bar_date")

# Sector names of the ticker reference data, and the column each one gets in
# the sector performance report.
SECTOR_COLUMNS = {
    "Consumer Discretionary": "consumer_discretionary",
    "Consumer Staples": "consumer_staples",
    "Energy": "energy",
    "Financials": "financials",
    "Health Care": "health_care",
    "Industrials": "industrials",
    "Information Technology": "information_technology",
    "Materials": "materials",
    "Real Estate": "real_estate",
}

# Trailing horizons of the sector performance report, in bars.
HORIZONS = (("1d", 1), ("5d", 5), ("1m", 21), ("3m", 63))

TRADING_DAYS_PER_YEAR = 252


def _closes(spark: SparkSession, root: str) -> DataFrame:
    return daily_bars(spark, root).select("symbol", "bar_date", "close", "volume")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close``, ``ret`` and ``log_ret`` (null unless both closes are
    positive; null prev_close on each symbol's first bar)."""
    prev = F.lag("close").over(by_symbol())
    ok = (prev > 0) & (F.col("close") > 0)
    return (
        bars.withColumn("prev_close", prev)
        .withColumn("ret", F.when(ok, F.col("close") / F.col("prev_close") - 1))
        .withColumn("log_ret", F.when(ok, F.log(F.col("close") / F.col("prev_close"))))
    )


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close simple and log returns of each symbol's daily bars."""
    rn = F.row_number().over(by_symbol())
    rows = with_returns(_closes(spark, root)).withColumn("_rn", rn)
    return rows.where(F.col("_rn") > 1).select("symbol", "bar_date", "close", "prev_close", "ret", "log_ret")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Simple 20- and 50-bar moving averages of daily closes."""
    bars = _closes(spark, root)

    def sma(n: int):
        frame = by_symbol().rowsBetween(-(n - 1), 0)
        return F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))

    return bars.select("symbol", "bar_date", "close", sma(20).alias("sma_20"), sma(50).alias("sma_50"))


def bollinger_bands(spark: SparkSession, root: str, n: int = 20, width: float = 2.0) -> DataFrame:
    """Bands ``width`` population standard deviations around the ``n``-bar mean."""
    frame = by_symbol().rowsBetween(-(n - 1), 0)
    rows = _closes(spark, root).select(
        "symbol", "bar_date", "close",
        F.count("close").over(frame).alias("_n"),
        F.avg("close").over(frame).alias("mid"),
        F.stddev_pop("close").over(frame).alias("_sd"),
    ).where(F.col("_n") == n)
    upper = F.col("mid") + F.lit(width) * F.col("_sd")
    lower = F.col("mid") - F.lit(width) * F.col("_sd")
    return rows.select(
        "symbol", "bar_date", "close", "mid", upper.alias("upper"), lower.alias("lower"),
    ).withColumn(
        "pct_b", F.when(F.col("upper") != F.col("lower"),
                        (F.col("close") - F.col("lower")) / (F.col("upper") - F.col("lower")))
    )


def volume_spikes(spark: SparkSession, root: str, lookback: int = 20, threshold: float = 3.0) -> DataFrame:
    """Bars whose volume is ``threshold`` sample deviations above the previous
    ``lookback`` bars."""
    frame = by_symbol().rowsBetween(-lookback, -1)
    vol = F.col("volume").cast("double")
    rows = _closes(spark, root).select(
        "symbol", "bar_date", "volume",
        F.count("volume").over(frame).alias("_n"),
        F.avg(vol).over(frame).alias("mean_20"),
        F.stddev_samp(vol).over(frame).alias("sd_20"),
    ).where((F.col("_n") == lookback) & (F.col("sd_20") > 0))
    return rows.withColumn("z", safe_ratio(F.col("volume") - F.col("mean_20"), F.col("sd_20"))).where(
        F.col("z") >= threshold
    ).select("symbol", "bar_date", "volume", "mean_20", "sd_20", "z")


def rolling_volatility(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Sample deviation of the last ``n`` returns, raw and annualised."""
    rets = daily_returns(spark, root).select("symbol", "bar_date", "ret")
    frame = by_symbol().rowsBetween(-(n - 1), 0)
    rows = rets.select(
        "symbol", "bar_date",
        F.count("ret").over(frame).alias("_n"),
        F.stddev_samp("ret").over(frame).alias("vol_20"),
    ).where(F.col("_n") == n)
    return rows.select("symbol", "bar_date", "vol_20",
                       (F.col("vol_20") * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR))).alias("vol_annual"))


def top_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest daily gains per date.  The rank filter lets Spark
    apply a partial top-k per date before the shuffle."""
    rets = daily_returns(spark, root).where(F.col("ret").isNotNull())
    rank = F.row_number().over(Window.partitionBy("bar_date").orderBy(F.col("ret").desc(), F.col("symbol")))
    return rets.select("bar_date", rank.alias("rank"), "symbol", "ret").where(F.col("rank") <= k)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Deepest fall of each symbol's close from its running peak."""
    bars = _closes(spark, root)
    running = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    dd = bars.withColumn("_peak", F.max("close").over(running)).where(F.col("_peak") > 0).withColumn(
        "_dd", safe_ratio(F.col("close"), F.col("_peak")) - 1
    )
    trough = dd.groupBy("symbol").agg(F.min(F.struct("_dd", "bar_date", "_peak")).alias("_t")).select(
        "symbol", F.col("_t._dd").alias("max_drawdown"), F.col("_t.bar_date").alias("trough_date"),
        F.col("_t._peak").alias("_peak_value"),
    )
    peaks = (
        bars.join(trough, "symbol")
        .where((F.col("bar_date") <= F.col("trough_date")) & (F.col("close") == F.col("_peak_value")))
        .groupBy("symbol").agg(F.min("bar_date").alias("peak_date"))
    )
    # Adding 0.0 turns a -0.0 drawdown (a symbol that never falls) into 0.0.
    return trough.join(peaks, "symbol", "left").select(
        "symbol", (F.col("max_drawdown") + F.lit(0.0)).alias("max_drawdown"), "peak_date", "trough_date"
    )


def beta_to_market(spark: SparkSession, root: str, min_days: int = 20) -> DataFrame:
    """Beta and correlation of each symbol against the equal-weighted market.

    The market series has one row per date, so joining it back is a join
    against a calendar-sized table that adaptive execution broadcasts.
    """
    rets = daily_returns(spark, root).where(F.col("ret").isNotNull()).select("symbol", "bar_date", "ret")
    market = rets.groupBy("bar_date").agg(F.avg("ret").alias("mkt"))
    joined = rets.join(market, "bar_date")
    stats = joined.groupBy("symbol").agg(
        F.count("*").alias("n_days"),
        F.covar_pop("ret", "mkt").alias("_cov"),
        F.var_pop("mkt").alias("_vm"),
        F.var_pop("ret").alias("_vr"),
        F.corr("ret", "mkt").alias("_corr"),
    ).where(F.col("n_days") >= min_days)
    return stats.select(
        "symbol", "n_days",
        F.when(F.col("_vm") > 0, F.col("_cov") / F.col("_vm")).alias("beta"),
        F.when((F.col("_vm") > 0) & (F.col("_vr") > 0), F.col("_corr")).alias("corr"),
    )


def _with_sector(spark: SparkSession, root: str, bars: DataFrame) -> DataFrame:
    sectors = read_table(spark, root, "tickers").select("symbol", "sector")
    return bars.join(sectors, "symbol", "left")


def sector_return_correlation(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Pearson correlation of daily mean sector returns for each sector pair.

    Sector returns are pivoted to one row per date with one column per
    sector, and every pair is a pair of aggregate expressions over that
    calendar-sized frame; no pairs of rows are generated.
    """
    rets = daily_returns(spark, root).where(F.col("ret").isNotNull()).select("symbol", "bar_date", "ret")
    sectored = _with_sector(spark, root, rets).where(F.col("sector").isNotNull())
    names = sorted(SECTOR_COLUMNS)
    wide = sectored.groupBy("bar_date").pivot("sector", names).agg(F.avg("ret"))
    aggs = []
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        xa = F.when(both, F.col(f"`{a}`"))
        xb = F.when(both, F.col(f"`{b}`"))
        aggs += [F.count(xa).alias(f"n{i}"), F.corr(xa, xb).alias(f"c{i}")]
    stats = wide.agg(*aggs)
    # corr is NaN exactly when one of the two series is constant.
    rows = F.array(*[
        F.struct(F.lit(a).alias("sector_a"), F.lit(b).alias("sector_b"),
                 F.col(f"n{i}").alias("n_days"),
                 F.when(~F.isnan(F.col(f"c{i}")), F.col(f"c{i}")).alias("corr"))
        for i, (a, b) in enumerate(pairs)
    ])
    return stats.select(F.inline(rows)).where(F.col("n_days") >= min_days)


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    """Mean member return per sector over trailing horizons of 1, 5, 21 and
    63 bars; one row per horizon, one column per sector."""
    bars = _closes(spark, root)
    newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("bar_date").desc()))
    longest = max(h for _, h in HORIZONS)
    recent = bars.withColumn("_rn", newest).where(F.col("_rn") <= longest + 1)
    per_symbol = recent.groupBy("symbol").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("close"))).alias("_last"),
        *[F.max(F.when(F.col("_rn") == h + 1, F.col("close"))).alias(f"_base_{name}") for name, h in HORIZONS],
    )
    rows = per_symbol.select(
        "symbol",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("horizon"),
                     F.when(F.col(f"_base_{name}") != 0,
                            F.col("_last") / F.col(f"_base_{name}") - 1).alias("ret"))
            for name, _ in HORIZONS
        ])),
    )
    sectored = _with_sector(spark, root, rows).where(F.col("sector").isNotNull())
    wide = sectored.groupBy("horizon").pivot("sector", sorted(SECTOR_COLUMNS)).agg(F.avg("ret"))
    horizons = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(HORIZONS)], "horizon string, _order int")
    out = horizons.join(wide, "horizon", "left").orderBy("_order")
    return out.select("horizon", *[
        F.col(f"`{sector}`").cast("double").alias(column) for sector, column in sorted(SECTOR_COLUMNS.items())
    ])


def sector_volume_share(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's share of all traded volume per date; symbols without a
    sector form the null-sector group."""
    bars = _with_sector(spark, root, _closes(spark, root))
    grouped = bars.groupBy("bar_date", "sector").agg(F.sum("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("bar_date"))
    return grouped.select("bar_date", "sector", "volume",
                          safe_ratio(F.col("volume").cast("double"), total.cast("double")).alias("share"))


def approx_volume_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate volume quartiles and 95th percentile per sector.  The
    sketch is mergeable, so it aggregates partially like any sum."""
    bars = _with_sector(spark, root, _closes(spark, root))
    q = F.percentile_approx("volume", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = bars.groupBy("sector").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("sector", "n", *[
        F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))
    ])


def _apply_per_symbol(spark: SparkSession, root: str, fn, schema: str) -> DataFrame:
    bars = _closes(spark, root).select("symbol", "bar_date", "close")
    return bars.groupBy("symbol").applyInPandas(fn, schema)


def ema_close(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Exponential moving average of daily closes, a = 2/(n+1), seeded with
    the first close."""
    def fn(pdf):
        return indicators.ema_frame(pdf, n)
    return _apply_per_symbol(spark, root, fn, "symbol string, bar_date date, close double, ema double")


def macd(spark: SparkSession, root: str, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line, signal line and histogram of daily closes."""
    def fn(pdf):
        return indicators.macd_frame(pdf, fast, slow, signal)
    return _apply_per_symbol(
        spark, root, fn,
        "symbol string, bar_date date, close double, macd double, signal double, hist double",
    )


def rsi_14(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Wilder's relative strength index of daily closes."""
    def fn(pdf):
        return indicators.rsi_frame(pdf, period)
    return _apply_per_symbol(
        spark, root, fn, "symbol string, bar_date date, avg_gain double, avg_loss double, rsi double"
    )


def latest_archive_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's most recent archived snapshot, record for record.

    The per-symbol choice is an aggregate; it is joined back on
    (symbol, file_name), so a hot symbol's many files spread over partitions.
    """
    snaps = snapshots(read_table(spark, root, "archive_records"))
    chosen = snaps.groupBy("symbol").agg(F.max(F.struct("run_date", "file_name")).alias("_f")).select(
        "symbol", F.col("_f.file_name").alias("file_name")
    )
    return snaps.join(chosen, ["symbol", "file_name"], "left_semi").select(
        "symbol", "run_date", "file_name", "bar_date", "open", "high", "low", "close", "volume"
    )


def archive_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars whose values differ between archived snapshots."""
    snaps = snapshots(read_table(spark, root, "archive_records")).where(F.col("bar_date").isNotNull())
    days = F.datediff("run_date", F.lit("1970-01-01").cast("date"))
    out = snaps.groupBy("symbol", "bar_date").agg(
        F.count_distinct(F.struct("open", "high", "low", "close", "volume")).alias("n_versions"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.max(F.struct((-days).alias("d"), "file_name", "close")).alias("_first"),
        F.max(F.struct("run_date", "file_name", "close")).alias("_last"),
    )
    return out.where(F.col("n_versions") > 1).select(
        "symbol", "bar_date", "n_versions", "first_run_date", "last_run_date",
        F.col("_first.close").alias("first_close"), F.col("_last.close").alias("last_close"),
    )


def intraday_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sessions rebuilt from minute bars against the archived daily bar."""
    minutes = topic_minute_bars(spark, root)
    sessions = minutes.groupBy("symbol", F.to_date("t").alias("day")).agg(
        F.max(F.struct("t", "close")).alias("_last"),
        F.sum("volume").alias("minute_volume"),
    ).select("symbol", "day", F.col("_last.close").alias("minute_close"), "minute_volume")
    daily = daily_bars(spark, root).select(
        "symbol", F.col("bar_date").alias("day"),
        F.col("close").alias("daily_close"), F.col("volume").alias("daily_volume"),
    )
    joined = sessions.join(daily, ["symbol", "day"])
    return joined.select(
        "symbol", "day", "minute_close", "daily_close",
        (safe_ratio(F.col("minute_close"), F.col("daily_close")) - 1).alias("close_diff"),
        "minute_volume", "daily_volume",
        safe_ratio(F.col("minute_volume").cast("double"), F.col("daily_volume").cast("double")).alias("volume_ratio"),
    )


def default_target_currency(spark: SparkSession, root: str) -> str | None:
    """The physical currency with the most daily dollar rates (ties to the
    smallest code): the conversion target when none is named."""
    from tickerflow.sources.fx import fx_daily_rates

    physical = read_table(spark, root, "currencies").where(F.col("kind") == "physical").select(
        F.col("code").alias("from_code"))
    rates = fx_daily_rates(spark, root).where((F.col("to_code") == "USD") & (F.col("from_code") != "USD"))
    ranked = rates.join(physical, "from_code").groupBy("from_code").count()
    best = ranked.orderBy(F.col("count").desc(), F.col("from_code")).select("from_code").first()
    return None if best is None else best[0]


def prices_in_currency(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily closes converted at the target currency's latest dollar rate on
    or before the bar date.  Without a target, the most quoted physical
    currency is used.

    The as-of lookup runs on dates only: the bar dates and rate dates form a
    calendar-sized timeline, a forward fill over it maps every bar date to
    its rate, and bars join that map on equality.
    """
    from tickerflow.sources.fx import fx_daily_rates

    if target is None:
        target = default_target_currency(spark, root)
    bars = _closes(spark, root).select("symbol", "bar_date", "close")
    rates = fx_daily_rates(spark, root).where(
        (F.col("from_code") == target) & (F.col("to_code") == "USD")
    ).select(F.col("day").alias("rate_date"), F.col("close").alias("rate"))
    timeline = bars.select(F.col("bar_date").alias("d")).distinct().join(
        rates.select(F.col("rate_date").alias("d")), "d", "full"
    ).join(rates, F.col("d") == F.col("rate_date"), "left")
    fill = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    asof = timeline.select(
        F.col("d").alias("bar_date"),
        F.last("rate_date", ignorenulls=True).over(fill).alias("rate_date"),
    ).join(rates, "rate_date", "left")
    # One row per calendar date: bounded by the calendar, safe to broadcast.
    out = bars.join(F.broadcast(asof), "bar_date", "left")
    return out.select(
        "symbol", "bar_date", "close", "rate_date", "rate",
        safe_ratio(F.col("close"), F.col("rate")).alias("close_target"),
    )



def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly OHLCV of every symbol from its daily bars, weeks starting on
    Monday: open of the first day, close of the last, extremes and summed
    volume."""
    from tickerflow.plans.fx import week_start

    bars = daily_bars(spark, root).withColumn("week_start", week_start(F.col("bar_date")))
    return bars.groupBy("symbol", "week_start").agg(
        F.min(F.struct("bar_date", "open")).open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("bar_date", "close")).close.alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_days"),
    )


def average_true_range(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Wilder's average true range of daily bars.

    True range (from each symbol's second bar on) is the largest of
    high - low, |high - previous close| and |low - previous close|.  The first
    ATR is the mean of the first ``period`` true ranges; afterwards
    atr_k = ((period - 1) * atr_{k-1} + tr_k) / period.  One row per bar from
    the ``period``-th true range on.
    """
    bars = daily_bars(spark, root).select("symbol", "bar_date", "high", "low", "close")
    prev = F.lag("close").over(by_symbol())
    tr = F.when(prev.isNotNull(), F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)))
    ranges = bars.select("symbol", "bar_date", tr.alias("tr")).where(F.col("tr").isNotNull())

    def fn(pdf):
        return indicators.atr_frame(pdf, period)

    return ranges.groupBy("symbol").applyInPandas(fn, "symbol string, bar_date date, tr double, atr double")
