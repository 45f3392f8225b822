"""Recursive indicators against pandas brute force on the daily series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tickerflow.plans import daily


@pytest.fixture(scope="module")
def series(spark, sf001):
    return daily.daily_bars(spark, sf001).select("symbol", "bar_date", "high", "low", "close").toPandas()


def _by_key(df, cols):
    return {(r.symbol, r.bar_date): tuple(getattr(r, c) for c in cols) for r in df.itertuples(index=False)}


def test_ema_matches_pandas(spark, sf001, series):
    got = _by_key(daily.ema_close(spark, sf001, 20).toPandas(), ["ema"])
    for symbol, g in series.sort_values("bar_date").groupby("symbol"):
        want = g.close.ewm(alpha=2 / 21, adjust=False).mean().to_numpy()
        for d, w in zip(g.bar_date, want):
            assert got[(symbol, d)][0] == pytest.approx(w, rel=1e-12)


def test_macd_matches_pandas(spark, sf001, series):
    got = _by_key(daily.macd(spark, sf001).toPandas(), ["macd", "signal", "hist"])
    for symbol, g in series.sort_values("bar_date").groupby("symbol"):
        line = (g.close.ewm(alpha=2 / 13, adjust=False).mean() - g.close.ewm(alpha=2 / 27, adjust=False).mean())
        signal = line.ewm(alpha=2 / 10, adjust=False).mean()
        for d, m, s in zip(g.bar_date, line, signal):
            assert got[(symbol, d)] == pytest.approx((m, s, m - s), rel=1e-9, abs=1e-12)
        assert got[(symbol, g.bar_date.iloc[0])][0] == 0.0


def _wilder(values, period):
    out = [None] * len(values)
    if len(values) >= period:
        avg = sum(values[:period]) / period
        out[period - 1] = avg
        for k in range(period, len(values)):
            avg = (avg * (period - 1) + values[k]) / period
            out[k] = avg
    return out


def test_rsi_matches_definition(spark, sf001, series):
    got = _by_key(daily.rsi_14(spark, sf001).toPandas(), ["avg_gain", "avg_loss", "rsi"])
    expected = 0
    for symbol, g in series.sort_values("bar_date").groupby("symbol"):
        closes = g.close.tolist()
        diffs = np.diff(closes)
        gains = _wilder([max(d, 0.0) for d in diffs], 14)
        losses = _wilder([max(-d, 0.0) for d in diffs], 14)
        for k, (ag, al) in enumerate(zip(gains, losses)):
            if ag is None:
                continue
            rsi = 100.0 if al == 0 and ag > 0 else 50.0 if al == 0 else 100 - 100 / (1 + ag / al)
            assert got[(symbol, g.bar_date.iloc[k + 1])] == pytest.approx((ag, al, rsi), rel=1e-9)
            expected += 1
    assert expected == len(got)


def test_atr_matches_definition(spark, sf001, series):
    got = _by_key(daily.average_true_range(spark, sf001).toPandas(), ["atr"])
    expected = 0
    for symbol, g in series.sort_values("bar_date").groupby("symbol"):
        prev = g.close.shift(1)
        tr = pd.concat([g.high - g.low, (g.high - prev).abs(), (g.low - prev).abs()], axis=1).max(axis=1)
        tr, dates = tr.iloc[1:].tolist(), g.bar_date.iloc[1:].tolist()
        for d, a in zip(dates, _wilder(tr, 14)):
            if a is not None:
                assert got[(symbol, d)][0] == pytest.approx(a, rel=1e-9)
                expected += 1
    assert expected == len(got)
