"""Topic queries against brute-force Python on the sf0.001 tables and on the
small table copy with nulls and repeated keys."""

from __future__ import annotations

import math

import pandas as pd
import pytest

import reference
from compare import _canon, _close, _sort_key
from tickerflow.plans import intraday, streams


def _rows(df):
    return sorted((tuple(_canon(v) for v in r) for r in df.collect()), key=_sort_key)


def _expected(rows):
    def norm(v):
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        if hasattr(v, "item") and not isinstance(v, (str, bytes)):
            v = v.item()
        if isinstance(v, float) and math.isnan(v):
            v = None
        return _canon(v)

    return sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key)


def _same(got, want):
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert _close(a, b), f"\n got  {a}\n want {b}"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir, odd):
    return odd if request.param == "odd" else f"{data_dir}/{request.param}"


def test_session_summary(spark, root):
    _same(_rows(intraday.session_summary(spark, root)), _expected(reference.session_summary(root)))


def test_vwap_daily(spark, root):
    _same(_rows(intraday.vwap_daily(spark, root)), _expected(reference.vwap_daily(root)))


@pytest.mark.parametrize("width", [5, 15, 60])
def test_resample_bars(spark, root, width):
    _same(_rows(intraday.resample_bars(spark, root, width)), _expected(reference.resample(root, width)))


def test_latest_bars(spark, root):
    _same(_rows(intraday.latest_bars(spark, root, 7)), _expected(reference.latest_bars(root, 7)))


def test_realized_volatility(spark, root):
    _same(_rows(intraday.realized_volatility(spark, root)), _expected(reference.realized_volatility(root)))


def test_opening_gaps(spark, root):
    _same(_rows(intraday.opening_gaps(spark, root)), _expected(reference.opening_gaps(root)))


def test_minute_gaps(spark, root):
    _same(_rows(intraday.minute_gaps(spark, root)), _expected(reference.minute_gaps(root)))


def test_message_rejects(spark, root):
    got = _rows(streams.message_rejects(spark, root).select("key", "publish_time", "value"))
    _same(got, _expected(reference.message_rejects(root)))


def test_stream_load_routes_listed_symbols_only(spark, root):
    survivors = reference.decode_frame(reference.survivors(root))
    valid = survivors[survivors["reason"].isna()]
    listed = sorted(valid["symbol"].unique())[:3]
    # Padded and repeated entries are trimmed and counted once.
    stocks = " , ".join([listed[0], listed[0]] + listed[1:]) + ","
    rows = streams.intraday_stream_load_job(spark, root, stocks=stocks, spec="t").collect()
    assert {r.key for r in rows} == reference.routed_keys(root, listed)
    assert all(r.route == f"t_{r.symbol}" for r in rows)
    assert all(r.window_end.timestamp() - r.window_start.timestamp() == 5 for r in rows)
    assert all(r.window_start <= r.publish_time < r.window_end for r in rows)


def test_streaming_rollup_equals_batch(spark, root):
    stream = _rows(streams.streaming_bar_rollup(spark, root))
    _same(stream, _expected(reference.resample(root, 5)))


def test_streaming_latest_quote_equals_batch(spark, root):
    want = [(r[0], r[2], r[3], r[4], r[5], r[6], r[7]) for r in reference.latest_bars(root, 1)]
    got = _rows(streams.streaming_latest_quote(spark, root).drop("publish_time"))
    _same(got, _expected(want))
