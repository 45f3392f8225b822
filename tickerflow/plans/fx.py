"""Currency analytics over daily rate records.

Every query starts from ``daily_rates`` (one record per pair and date).  The
dollar leg of each pair is looked up with equi-joins on (code, day); the
currency dimension is a small fixed table joined by exact code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.expressions import safe_ratio
from tickerflow.sources.fx import fx_daily_rates, usd_rates
from tickerflow.sources.tables import read_table


def fx_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cross rate of every ordered pair of non-dollar codes that both have a
    dollar rate on the day: usd(base) / usd(quote), quote units per base.

    The output is every ordered pair per day by definition; the join runs on
    day and each side holds one row per currency and day.
    """
    usd = usd_rates(fx_daily_rates(spark, root))
    base = usd.select("day", F.col("code").alias("base"), F.col("usd").alias("_b"))
    quote = usd.select("day", F.col("code").alias("quote"), F.col("usd").alias("_q"))
    pairs = base.join(quote, "day").where((F.col("base") != F.col("quote")) & (F.col("_q") != 0))
    return pairs.select("day", "base", "quote", (F.col("_b") / F.col("_q")).alias("cross"))


def fx_triangulation_check(spark: SparkSession, root: str) -> DataFrame:
    """Quoted non-dollar pairs against the rate implied through the dollar."""
    rates = fx_daily_rates(spark, root)
    usd = usd_rates(rates)
    quoted = rates.where((F.col("from_code") != "USD") & (F.col("to_code") != "USD")).select(
        "day", "from_code", "to_code", F.col("close").alias("quoted")
    )
    leg_from = usd.select(F.col("code").alias("from_code"), "day", F.col("usd").alias("_from_usd"))
    leg_to = usd.select(F.col("code").alias("to_code"), "day", F.col("usd").alias("_to_usd"))
    joined = quoted.join(leg_from, ["from_code", "day"]).join(leg_to, ["to_code", "day"])
    implied = safe_ratio(F.col("_from_usd"), F.col("_to_usd"))
    return joined.select(
        "day", "from_code", "to_code", "quoted", implied.alias("implied")
    ).withColumn("rel_diff", safe_ratio(F.col("quoted"), F.col("implied")) - 1)


def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "currencies").select("code", "name", "kind", "supply")


def latest_fx_rate(spark: SparkSession, root: str) -> DataFrame:
    """Latest rate of every pair with both currency names."""
    quotes = read_table(spark, root, "fx_quotes")
    latest = quotes.groupBy(
        F.col("metadata.fromSymbol").alias("from_code"), F.col("metadata.toSymbol").alias("to_code")
    ).agg(F.max(F.struct("timestamp", F.col("metadata.lastRefreshed").alias("lr"), "close")).alias("_l"))
    names = _names(spark, root)
    from_names = names.select(F.col("code").alias("from_code"), F.col("name").alias("from_name"))
    to_names = names.select(F.col("code").alias("to_code"), F.col("name").alias("to_name"))
    out = latest.join(from_names, "from_code", "left").join(to_names, "to_code", "left")
    return out.select(
        "from_code", "from_name", "to_code", "to_name",
        F.col("_l.close").alias("rate"),
        F.substring(F.col("_l.timestamp"), 1, 10).try_cast("date").alias("rate_date"),
    )


def crypto_daily(spark: SparkSession, root: str) -> DataFrame:
    """Digital-currency daily prices in their market and in dollars, with
    market capitalisation from circulating supply."""
    rates = fx_daily_rates(spark, root)
    digital = _names(spark, root).where(F.col("kind") == "digital").select(
        F.col("code").alias("from_code"), "supply"
    )
    coins = rates.join(digital, "from_code")
    usd = usd_rates(rates).select(F.col("code").alias("to_code"), "day", F.col("usd").alias("_usd"))
    joined = coins.join(usd, ["to_code", "day"], "left")
    usd_rate = F.when(F.col("to_code") == "USD", F.lit(1.0)).otherwise(F.col("_usd"))
    out = joined.select(
        F.col("from_code").alias("code"), F.col("to_code").alias("market"), "day", "high", "close",
        usd_rate.alias("usd_rate"), "supply",
    )
    return out.select(
        "code", "market", "day", "high", "close", "usd_rate",
        (F.col("high") * F.col("usd_rate")).alias("high_usd"),
        (F.col("close") * F.col("usd_rate")).alias("close_usd"),
        (F.col("close") * F.col("usd_rate") * F.col("supply")).alias("market_cap_usd"),
    )


def week_start(day: F.Column) -> F.Column:
    """Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_fx_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly OHLC of every pair from its daily records."""
    rates = fx_daily_rates(spark, root).withColumn("week_start", week_start(F.col("day")))
    return rates.groupBy("from_code", "to_code", "week_start").agg(
        F.min(F.struct("day", "open")).open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("day", "close")).close.alias("close"),
        F.count("*").alias("n_days"),
    )
