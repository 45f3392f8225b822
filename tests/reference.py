"""Plain-Python statements of the topic queries, used as brute-force checks.

Everything here runs on one machine with pandas and exists only for tests:
it decodes every message byte by byte, deduplicates with a sort, and
computes each result row by row.
"""

from __future__ import annotations

import math
import os

import pandas as pd

from row_codec import read_payload
from tickerflow.functions.avro_codec import RECORD_FIELDS


def messages(root: str) -> pd.DataFrame:
    frame = pd.read_parquet(os.path.join(root, "topic_messages.parquet"))
    frame["value"] = frame["value"].map(lambda v: b"" if v is None else bytes(v))
    frame["publish_time"] = pd.to_datetime(frame["publish_time"], utc=True).dt.tz_localize(None)
    return frame


def survivors(root: str) -> pd.DataFrame:
    """Earliest publish_time per key, ties to the smaller payload."""
    frame = messages(root).sort_values(["key", "publish_time", "value"], kind="stable")
    return frame.drop_duplicates("key", keep="first").reset_index(drop=True)


def decode_frame(frame: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for rec in frame.itertuples(index=False):
        values, reason = read_payload(rec.value)
        values = values or (None,) * len(RECORD_FIELDS)
        rows.append((rec.key, rec.publish_time, rec.value, reason) + tuple(values))
    return pd.DataFrame(rows, columns=["key", "publish_time", "value", "reason", *RECORD_FIELDS])


def minute_bars(root: str) -> pd.DataFrame:
    decoded = decode_frame(survivors(root))
    bars = decoded[decoded["reason"].isna() & (decoded["interval"] == "1min")].copy()
    bars["t"] = pd.to_datetime(bars["timestamp"], format="ISO8601", errors="coerce")
    bars = bars[bars["t"].notna()]
    bars["day"] = bars["t"].dt.date
    return bars.sort_values(["symbol", "t"]).reset_index(drop=True)


def session_summary(root: str) -> list[tuple]:
    out = []
    for (symbol, day), g in minute_bars(root).groupby(["symbol", "day"]):
        out.append((symbol, day, g.t.min(), g.t.max(), len(g), len(g) / 390.0, g.open.iloc[0], g.high.max(),
                    g.low.min(), g.close.iloc[-1], int(g.volume.sum())))
    return out


def vwap_daily(root: str) -> list[tuple]:
    out = []
    for (symbol, day), g in minute_bars(root).groupby(["symbol", "day"]):
        vol = int(g.volume.sum())
        pv = float((g.volume * (g.high + g.low + g.close) / 3.0).sum())
        out.append((symbol, day, pv / vol if vol else None, vol, len(g)))
    return out


def resample(root: str, width: int) -> list[tuple]:
    bars = minute_bars(root)
    step = pd.Timedelta(minutes=width)
    bars["bar_end"] = bars["t"].dt.ceil(step)
    out = []
    for (symbol, end), g in bars.groupby(["symbol", "bar_end"]):
        out.append((symbol, end, g.open.iloc[0], g.high.max(), g.low.min(), g.close.iloc[-1],
                    int(g.volume.sum()), len(g)))
    return out


def latest_bars(root: str, n: int) -> list[tuple]:
    out = []
    for symbol, g in minute_bars(root).groupby("symbol"):
        g = g.sort_values("t", ascending=False).head(n)
        for rank, r in enumerate(g.itertuples(index=False), start=1):
            out.append((symbol, rank, r.t, r.open, r.high, r.low, r.close, r.volume))
    return out


def realized_volatility(root: str) -> list[tuple]:
    out = []
    for (symbol, day), g in minute_bars(root).groupby(["symbol", "day"]):
        closes = g.close.tolist()
        rets = [math.log(b / a) for a, b in zip(closes, closes[1:]) if a > 0 and b > 0]
        if rets:
            out.append((symbol, day, len(rets), math.sqrt(sum(r * r for r in rets))))
    return out


def opening_gaps(root: str) -> list[tuple]:
    out = []
    for symbol, g in minute_bars(root).groupby("symbol"):
        sessions = [(day, s.open.iloc[0], s.close.iloc[-1]) for day, s in g.groupby("day")]
        for (pday, _, pclose), (day, first_open, _) in zip(sessions, sessions[1:]):
            out.append((symbol, day, pday, first_open, pclose, first_open / pclose - 1 if pclose else None))
    return out


def minute_gaps(root: str) -> list[tuple]:
    out = []
    for (symbol, day), g in minute_bars(root).groupby(["symbol", "day"]):
        start = pd.Timestamp(day) + pd.Timedelta(hours=9, minutes=31)
        end = pd.Timestamp(day) + pd.Timedelta(hours=16)
        present = set(g.t[(g.t >= start) & (g.t <= end)])
        if not present:
            continue
        run = []
        label = start
        while label <= end + pd.Timedelta(minutes=1):
            if label <= end and label not in present:
                run.append(label)
            elif run:
                out.append((symbol, day, run[0], run[-1], len(run)))
                run = []
            label += pd.Timedelta(minutes=1)
    return out


def message_rejects(root: str) -> list[tuple]:
    decoded = decode_frame(survivors(root))
    bad = decoded[decoded["reason"].notna()]
    return [(r.key, r.publish_time, r.value) for r in bad.itertuples(index=False)]


def routed_keys(root: str, symbols: list[str] | None) -> set[str]:
    decoded = decode_frame(survivors(root))
    ok = decoded[decoded["reason"].isna()]
    if symbols is not None:
        ok = ok[ok["symbol"].isin(symbols)]
    return set(ok["key"])

