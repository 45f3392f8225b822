"""Daily currency-pair rate records.

Provider runs overlap heavily, so one (pair, date) appears in many runs.  A
daily rate record is the copy greatest by (lastRefreshed, close), with the
remaining values as a deterministic tie-break: one partially aggregated
group-by on (from, to, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.expressions import bar_date
from tickerflow.sources.tables import read_table


def daily_rates(quotes: DataFrame) -> DataFrame:
    """``from_code, to_code, day, lastRefreshed, open, high, low, close``."""
    return (
        quotes.select(
            F.col("metadata.fromSymbol").alias("from_code"),
            F.col("metadata.toSymbol").alias("to_code"),
            bar_date("timestamp").alias("day"),
            F.col("metadata.lastRefreshed").alias("lastRefreshed"),
            "open", "high", "low", "close",
        )
        .where(F.col("day").isNotNull() & F.col("from_code").isNotNull() & F.col("to_code").isNotNull())
        .groupBy("from_code", "to_code", "day")
        .agg(F.max(F.struct("lastRefreshed", "close", "open", "high", "low")).alias("_best"))
        .select("from_code", "to_code", "day", "_best.lastRefreshed", "_best.open",
                "_best.high", "_best.low", "_best.close")
    )


def fx_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return daily_rates(read_table(spark, root, "fx_quotes"))


def usd_rates(rates: DataFrame) -> DataFrame:
    """Each non-dollar code's dollar rate per day: ``code, day, usd``."""
    return (
        rates.where((F.col("to_code") == "USD") & (F.col("from_code") != "USD"))
        .select(F.col("from_code").alias("code"), "day", F.col("close").alias("usd"))
    )
