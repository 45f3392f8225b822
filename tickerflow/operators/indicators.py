"""Recursive series indicators, run per symbol with ``applyInPandas``.

Exponential averages and Wilder smoothing depend on their own previous
value, so no window frame expresses them.  They are computed per symbol on
the daily series, which holds at most one row per calendar day, so one
symbol's group stays small however much raw data produced it.

The module depends only on pandas and numpy so it ships to workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def ema(values: np.ndarray, period: int) -> np.ndarray:
    """EMA seeded with the first value: e_1 = x_1, e_k = a*x_k + (1-a)*e_{k-1}."""
    alpha = 2.0 / (period + 1.0)
    out = np.empty(len(values), dtype="float64")
    acc = 0.0
    for i, x in enumerate(values):
        acc = x if i == 0 else alpha * x + (1.0 - alpha) * acc
        out[i] = acc
    return out


def ema_frame(pdf: pd.DataFrame, period: int) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date")
    closes = pdf["close"].to_numpy(dtype="float64")
    return pd.DataFrame({
        "symbol": pdf["symbol"].to_numpy(),
        "bar_date": pdf["bar_date"].to_numpy(),
        "close": closes,
        "ema": ema(closes, period),
    })


def macd_frame(pdf: pd.DataFrame, fast: int, slow: int, signal: int) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date")
    closes = pdf["close"].to_numpy(dtype="float64")
    line = ema(closes, fast) - ema(closes, slow)
    sig = ema(line, signal)
    return pd.DataFrame({
        "symbol": pdf["symbol"].to_numpy(),
        "bar_date": pdf["bar_date"].to_numpy(),
        "close": closes,
        "macd": line,
        "signal": sig,
        "hist": line - sig,
    })


def rsi_frame(pdf: pd.DataFrame, period: int) -> pd.DataFrame:
    """Wilder RSI: simple mean of the first ``period`` gains and losses, then
    avg_k = ((period-1)*avg_{k-1} + value_k) / period."""
    pdf = pdf.sort_values("bar_date")
    closes = pdf["close"].to_numpy(dtype="float64")
    dates = pdf["bar_date"].to_numpy()
    rows_date, rows_gain, rows_loss, rows_rsi = [], [], [], []
    if len(closes) > period:
        diff = np.diff(closes)
        gains = np.maximum(diff, 0.0)
        losses = np.maximum(-diff, 0.0)
        avg_gain = float(gains[:period].mean())
        avg_loss = float(losses[:period].mean())
        for k in range(period - 1, len(diff)):
            if k >= period:
                avg_gain = ((period - 1) * avg_gain + gains[k]) / period
                avg_loss = ((period - 1) * avg_loss + losses[k]) / period
            if avg_loss == 0.0:
                rsi = 100.0 if avg_gain > 0.0 else 50.0
            else:
                rsi = 100.0 - 100.0 / (1.0 + avg_gain / avg_loss)
            rows_date.append(dates[k + 1])
            rows_gain.append(avg_gain)
            rows_loss.append(avg_loss)
            rows_rsi.append(rsi)
    symbol = pdf["symbol"].iloc[0] if len(pdf) else None
    return pd.DataFrame({
        "symbol": [symbol] * len(rows_date),
        "bar_date": rows_date,
        "avg_gain": pd.Series(rows_gain, dtype="float64"),
        "avg_loss": pd.Series(rows_loss, dtype="float64"),
        "rsi": pd.Series(rows_rsi, dtype="float64"),
    })


def atr_frame(pdf: pd.DataFrame, period: int) -> pd.DataFrame:
    """Wilder smoothing of true ranges, seeded with their first ``period``-mean."""
    pdf = pdf.sort_values("bar_date")
    ranges = pdf["tr"].to_numpy(dtype="float64")
    dates = pdf["bar_date"].to_numpy()
    out_dates, out_tr, out_atr = [], [], []
    if len(ranges) >= period:
        atr = float(ranges[:period].mean())
        for k in range(period - 1, len(ranges)):
            if k >= period:
                atr = ((period - 1) * atr + ranges[k]) / period
            out_dates.append(dates[k])
            out_tr.append(ranges[k])
            out_atr.append(atr)
    symbol = pdf["symbol"].iloc[0] if len(pdf) else None
    return pd.DataFrame({
        "symbol": [symbol] * len(out_dates),
        "bar_date": out_dates,
        "tr": pd.Series(out_tr, dtype="float64"),
        "atr": pd.Series(out_atr, dtype="float64"),
    })
