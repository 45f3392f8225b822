"""Merged price histories, superfluous archive files and price alerts against brute force."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import reference
from compare import duck
from test_streaming_restart import _stage, _topic_files
from tickerflow.plans import backtest, merged, retention
from tickerflow.plans.oracles import DAILY_BARS
from tickerflow.streaming import alerts, load

PRICES = ("open", "high", "low", "close", "volume")


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir, odd):
    return odd if request.param == "odd" else os.path.join(data_dir, request.param)


def test_daily_history_fills_days_the_archive_lacks(spark, root, scratch):
    want = {(s, day): (o, h, lo, c, v, "intraday", n) for s, day, _, _, n, _, o, h, lo, c, v in reference.session_summary(root)}
    archived = duck(root).execute(DAILY_BARS + "SELECT symbol, bar_date, open, high, low, close, volume FROM bars WHERE symbol IS NOT NULL")
    want |= {row[:2]: (*row[2:], "archive", None) for row in archived.fetchall()}
    for _ in range(2):  # the second run replaces the first
        rows = merged.update_price_history(spark, root, os.path.join(scratch, "daily")).collect()
        assert len(rows) == len(want)
        assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want


def _candidates(root):
    for r in reference.decode_frame(reference.messages(root)).itertuples(index=False):
        if r.reason is None:
            t = pd.to_datetime(r.timestamp, format="ISO8601", errors="coerce")
            yield r.symbol, r.interval, t, r.lastRefreshed, r.publish_time, tuple(getattr(r, c) for c in PRICES), "topic"
    responses = duck(root).execute("SELECT metadata, received_at AT TIME ZONE 'UTC', bars FROM quote_responses "
                                   "WHERE http_status = 200 AND metadata IS NOT NULL AND bars IS NOT NULL").fetchall()
    for metadata, received, bars in responses:
        for bar in filter(None, bars):
            yield (metadata.get("2. Symbol"), metadata.get("4. Interval"), pd.Timestamp(bar["dateTime"]), metadata.get("3. Last Refreshed"),
                   pd.Timestamp(received), tuple(bar[c] for c in PRICES), "responses")


def test_superfluous_files_can_go_together(spark):
    """Files made up for the test: the second restates a bar, the fifth is deleted already, the last has no valid run date."""
    def name(day):
        return f"b/stock/{day}/A--00000-of-00001.avro"

    held = {"2025-11-04": [("x", 1.0), ("y", 2.0)], "2025-11-05": [("x", 1.0), ("y", 2.5), ("y", 2.5)], "2025-11-06": [("y", 2.5), ("z", None)],
            "2025-11-07": [("x", 1.0), ("y", 2.5), ("z", None)], "2025-11-08": [("x", 1.0), ("y", 2.0)], "none": [("x", 1.0)]}
    rows = [(name(day), ("A",), t, 1.0, 1.0, 1.0, close, 7) for day, bars in held.items() for t, close in bars]
    records = spark.createDataFrame(rows, "file_name string, metadata struct<symbol: string>, timestamp string, open double, high double, "
                                          "low double, close double, volume long")
    told = [(1, "2025-11-08", 5, "OBJECT_FINALIZE"), (2, "2025-11-08", 5, "OBJECT_DELETE"), (3, "2025-11-05", 9, "OBJECT_FINALIZE")]
    landed = spark.createDataFrame([(k, "b", name(day)[2:], size, kind, dt.datetime(2025, 11, 9)) for k, day, size, kind in told],
                                   "event_id long, bucket string, name string, size long, event_type string, event_time timestamp")
    got = {r.file_name: (r.n_bars, r.size) for r in retention.superfluous_files(records, landed).collect()}
    assert got == {name("2025-11-05"): (2, 9), name("2025-11-06"): (2, None)}
    assert retention.superfluous_files(records.where(~F.col("file_name").isin(list(got))), landed).count() == 0


def test_crossover_on_a_rise_and_a_fall(spark):
    """Closes made up for the test: level, then rising, then falling; one symbol is a bar short, one has a gap."""
    closes = [10.0] * 50 + [11.0, 12.0, 13.0] + [5.0] * 10
    rows = [(s, dt.date(2025, 1, 1) + dt.timedelta(k), c) for s, n in (("A", 63), ("SHORT", 50), ("NONE", 63))
            for k, c in enumerate(closes[:n])]
    rows[-1] = (*rows[-1][:2], None)
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, close double")
    row, = backtest.crossover(bars).collect()
    assert (row.symbol, row.start_date, row.end_date, row.n_entries) == ("A", dt.date(2025, 2, 19), dt.date(2025, 3, 4), 1)
    # After the first close of 5 the fast mean, 10.05, is still above the slow one, 10.02.
    assert row.n_held == 4 and row.strategy_value == pytest.approx(5 / 11) and row.hold_value == pytest.approx(0.5)


def test_price_alerts_follow_late_messages(spark, root, scratch):
    paths = _topic_files(root, scratch)
    inbox, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    for upto in (2, 4):
        _stage(paths, inbox, upto)
        load.run_stream_load(spark, inbox, out, max_files_per_trigger=1)
    want = {}
    for symbol, g in reference.minute_bars(root).query("close > 0").groupby("symbol"):
        for t, close in zip(g.t, g.close):
            near = g.close[(g.t < t) & (g.t >= t - pd.Timedelta(minutes=30))]
            if len(near) and (close / near.min() - 1 > 0.0075 - 1e-9 or close / near.max() - 1 < 1e-9 - 0.0075):
                want[symbol, t] = (close, near.min(), near.max())
    rows = alerts.price_alerts_view(spark, out).collect()
    assert len(rows) == len(want)
    assert {(r.symbol, pd.Timestamp(r.t)): (r.close, r.low, r.high) for r in rows} == want


def test_price_moves_reach_across_midnight(spark):
    """Closes made up for the test."""
    at = dt.datetime(2025, 11, 4)
    rows = [("A", at - dt.timedelta(minutes=30), 100.0), ("A", at, 101.0), ("A", at + dt.timedelta(minutes=31), 90.0)]
    bars = spark.createDataFrame(rows, "symbol string, t timestamp_ntz, close double")
    assert [(r.t, r.low) for r in alerts.price_moves(bars).collect()] == [(at, 100.0)]
