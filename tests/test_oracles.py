"""Batch queries against their reference SQL, on the sf0.01 tables and on
the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tickerflow.plans import archive, backtest, daily, fx, history, intraday, publish, retention, streams
from tickerflow.plans.oracles import ORACLE_SQL

QUERIES = {
    "publish_gap_alerts": publish.publish_gap_alerts,
    "daily_returns": daily.daily_returns,
    "moving_averages": daily.moving_averages,
    "bollinger_bands": daily.bollinger_bands,
    "volume_spikes": daily.volume_spikes,
    "rolling_volatility": daily.rolling_volatility,
    "top_movers": daily.top_movers,
    "max_drawdown": daily.max_drawdown,
    "beta_to_market": daily.beta_to_market,
    "sector_return_correlation": daily.sector_return_correlation,
    "sector_volume_share": daily.sector_volume_share,
    "sector_performance": daily.sector_performance,
    "latest_archive_snapshot": daily.latest_archive_snapshot,
    "archive_revisions": daily.archive_revisions,
    "bar_history_merge": archive.bar_history_merge,
    "bar_version_history_job": history.bar_version_history_job,
    "weekly_bars": daily.weekly_bars,
    "crossover_backtest": backtest.crossover_backtest,
    "deletable_archive_files": retention.deletable_archive_files,
    "fx_cross_rates": fx.fx_cross_rates,
    "fx_triangulation_check": fx.fx_triangulation_check,
    "latest_fx_rate": fx.latest_fx_rate,
    "crypto_daily": fx.crypto_daily,
    "weekly_fx_bars": fx.weekly_fx_bars,
    "prices_in_currency": daily.prices_in_currency,
    "fx_archive_job": archive.fx_archive_job,
    "daily_archive_job": archive.daily_archive_job,
    "landed_file_manifest": archive.landed_file_manifest,
    "landed_file_load_job": streams.landed_file_load_job,
    "staging_completeness_check": archive.staging_completeness_check,
    "late_messages": intraday.late_messages,
    "publisher_activity": intraday.publisher_activity,
}


def test_every_statement_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), duck(sf001), ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_odd(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), duck(odd), ORACLE_SQL[name])


ZONE_SENSITIVE = ("late_messages", "publisher_activity",
                  "daily_archive_job",)


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_zone(spark, sf001, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = QUERIES[name](spark, sf001)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same(spark.createDataFrame(rows, df.schema), duck(sf001), ORACLE_SQL[name])
