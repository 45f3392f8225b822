"""Alerts for sharp price moves, read from what the topic load has written so far.

The load settles which copy of a message counts, whenever it arrives, so alerts
need no stream or state of their own: a late message changes the alerts it
concerns at the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions.expressions import ntz_micros
from tickerflow.sources.topic import minute_bars
from tickerflow.streaming.load import routed_view

# A move that misses the threshold by less than this still counts.
SLACK = 1e-9


def price_moves(bars: DataFrame, threshold: float = 0.0075, span_minutes: int = 30) -> DataFrame:
    """Bars whose close lies ``threshold`` above the lowest or below the highest close of the
    ``span_minutes`` before them.

    Windows are split by day, so a symbol's long history is spread over many tasks.  A bar also
    joins the next day's window where it lies within its reach.
    """
    if not 0 < span_minutes <= 1440:
        raise ValueError(f"span of {span_minutes} minutes isn't within a day")
    micros = ntz_micros(F.col("t"))
    reach = F.to_date(F.col("t") + F.expr(f"INTERVAL {int(span_minutes)} MINUTES"))
    before = Window.partitionBy("symbol", "_day").orderBy("_at").rangeBetween(-span_minutes * 60_000_000, -1)
    return (
        bars.where("close > 0")
        .select("symbol", "t", "close", micros.alias("_at"), F.explode(F.array_distinct(F.array(F.to_date("t"), reach))).alias("_day"))
        .withColumns({"low": F.min("close").over(before), "high": F.max("close").over(before)})
        .where((F.col("_day") == F.to_date("t")) & F.col("low").isNotNull())
        .withColumns({"rise": F.col("close") / F.col("low") - 1, "fall": F.col("close") / F.col("high") - 1})
        .where((F.col("rise") > threshold - SLACK) | (F.col("fall") < SLACK - threshold))
        .select("symbol", "t", "close", "low", "high", "rise", "fall")
    )


def price_alerts_view(spark: SparkSession, out: str, threshold: float = 0.0075, span_minutes: int = 30) -> DataFrame:
    """Current alerts of the topic load that writes to ``out``, for the symbols it routes."""
    return price_moves(minute_bars(routed_view(spark, out)), threshold, span_minutes)
