"""Physical plans: pruning and pushdown reach the scan, Python runs only
where needed and once, rank filters become partial top-k."""

from __future__ import annotations

from tickerflow.plans import daily, fx, intraday


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_daily_queries_run_no_python(spark, sf001):
    for query in (daily.daily_returns, daily.moving_averages, daily.top_movers, daily.sector_volume_share):
        plan = _plan(query(spark, sf001))
        assert "ArrowEvalPython" not in plan and "Python" not in plan


def test_archive_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(daily.daily_returns(spark, sf001))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    # Copies of a bar are ranked by run date, file and values, so prices are
    # read; of the metadata only the symbol is.
    assert "metadata:struct<symbol:string>" in schema
    for unused in ("information", "lastRefreshed", "outputSize", "timeZone"):
        assert unused not in schema


def test_nested_currency_filter_reaches_the_scan(spark, sf001):
    text = _formatted(fx.fx_cross_rates(spark, sf001))
    assert "EqualTo(metadata.toSymbol,USD)" in text


def test_payloads_decoded_once(spark, sf001):
    for query in (intraday.session_summary, intraday.interval_collisions, intraday.duplicate_publication_stats):
        assert _plan(query(spark, sf001)).count("ArrowEvalPython") == 1


def test_rank_filters_limit_before_the_shuffle(spark, sf001):
    for query in (intraday.latest_bars, daily.top_movers):
        assert "WindowGroupLimit" in _plan(query(spark, sf001))
