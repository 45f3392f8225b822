"""Trading rules tried on the archived daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.plans.daily import by_symbol
from tickerflow.sources.archive import daily_bars

# Averages closer than this count as equal, so that rounding never decides a trade.
MARGIN = 1e-9


def crossover(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Result of holding each symbol only while its ``fast`` mean close lies above its ``slow`` one.

    The position is taken at a bar's close and kept to the next bar's, from the
    ``slow``-th bar on.  Symbols with fewer than ``slow + 1`` bars, or with a close
    that is missing or not positive, have no row.  Trading costs nothing.
    """
    def mean(n: int):
        return F.avg("close").over(by_symbol().rowsBetween(-(n - 1), 0))

    steps = (
        bars.select("symbol", "bar_date", "close", mean(fast).alias("_fast"), mean(slow).alias("_slow"),
                    F.row_number().over(by_symbol()).alias("_bar"), F.lead("close").over(by_symbol()).alias("_next"))
        .withColumn("_held", (F.col("_bar") >= slow) & F.col("_next").isNotNull()
                    & F.coalesce(F.col("_fast") > F.col("_slow") * (1 + MARGIN), F.lit(False)))
        .withColumn("_entry", F.col("_held") & ~F.lag("_held", 1, False).over(by_symbol()))
    )
    started = F.when(F.col("_bar") >= slow, F.col("bar_date"))
    growth = F.when(F.col("_held") & (F.col("close") > 0), F.col("_next") / F.col("close"))
    return (
        steps.groupBy("symbol").agg(
            F.min(started).alias("start_date"), F.max("bar_date").alias("end_date"),
            F.count_if("_held").cast("int").alias("n_held"), F.count_if("_entry").cast("int").alias("n_entries"),
            F.coalesce(F.product(growth), F.lit(1.0)).alias("strategy_value"),
            F.max_by("close", "bar_date").alias("_last"), F.max(F.when(F.col("_bar") == slow, F.col("close"))).alias("_first"),
            F.count("*").alias("_bars"), F.count_if(F.col("close") > 0).alias("_positive"))
        .where((F.col("_bars") > slow) & (F.col("_positive") == F.col("_bars")))
        .select("symbol", "start_date", "end_date", "n_held", "n_entries", "strategy_value",
                (F.col("_last") / F.col("_first")).alias("hold_value"))
    )


def crossover_backtest(spark: SparkSession, root: str, fast: int = 20, slow: int = 50) -> DataFrame:
    """The moving-average strategy against simply holding, for every archived symbol."""
    return crossover(daily_bars(spark, root).select("symbol", "bar_date", "close"), fast, slow)
