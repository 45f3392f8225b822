"""Jobs: publish filters and payloads, archive writes and reruns, Avro JSON
round trips, approximation bounds and message statistics."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import reference
from tickerflow.functions.avro_codec import RECORD_FIELDS, decode_record
from tickerflow.plans import archive, daily, intraday, publish, streams
from tickerflow.schemas import TABLES
from tickerflow.sources.tables import read_table

UTC = dt.timezone.utc


def _write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _bar(t, close=10.0, volume=5):
    return (t, 9.0, 11.0, 8.0, close, volume)


def _intraday_meta(symbol="MSFT", interval="1min"):
    meta = {"1. Information": "Intraday bars", "2. Symbol": symbol, "3. Last Refreshed": "2020-03-10 10:00:00",
            "5. Output Size": "Compact", "6. Time Zone": "US/Eastern"}
    if interval:
        meta["4. Interval"] = interval
    return meta


@pytest.fixture()
def edge_root(spark, scratch):
    """Made-up responses around a poll at 2020-03-10 10:00 New York time."""
    times = [dt.datetime(2020, 3, 9, 16, 0), dt.datetime(2020, 3, 10, 9, 20), dt.datetime(2020, 3, 10, 9, 21),
             dt.datetime(2020, 3, 10, 10, 0), dt.datetime(2020, 3, 10, 10, 1), dt.datetime(2020, 3, 11, 0, 0),
             dt.datetime(2020, 3, 10, 9, 31, 5)]
    bars = [_bar(t) for t in times] + [_bar(dt.datetime(2020, 3, 10, 9, 40), close=None)]
    received = dt.datetime(2020, 3, 10, 14, 0, 0, tzinfo=UTC)
    no_zone = {k: v for k, v in _intraday_meta("AAPL").items() if k != "6. Time Zone"}
    _write_tables(
        spark, scratch,
        fetch_requests=[(1, "MSFT", "TIME_SERIES_INTRADAY", "1min", "compact", received),
                        (2, "AAPL", "TIME_SERIES_INTRADAY", "1min", "compact", received),
                        (3, "IBM", "TIME_SERIES_INTRADAY", None, "compact", received)],
        quote_responses=[(10, 1, received, 200, None, _intraday_meta(), bars),
                         (11, 2, received, 200, None, no_zone, bars),
                         (12, 3, received, 200, None, _intraday_meta("IBM", None), [_bar(times[3])]),
                         (13, 1, received, 503, "busy", None, None)],
    )
    return scratch


def _published_times(df):
    return sorted(decode_record(r.value)[RECORD_FIELDS.index("timestamp")] for r in df.collect())


def test_trailing_window_keeps_open_lower_bound(spark, edge_root):
    msgs = publish.intraday_publish_job(spark, edge_root).where(F.col("key").startswith("MSFT"))
    assert _published_times(msgs) == ["2020-03-10T09:21", "2020-03-10T09:31:05", "2020-03-10T10:00"]


def test_through_date_keeps_earlier_sessions(spark, edge_root):
    msgs = publish.intraday_batch_publish_job(spark, edge_root).where(F.col("key").startswith("MSFT"))
    assert _published_times(msgs) == ["2020-03-09T16:00", "2020-03-10T09:20", "2020-03-10T09:21",
                                      "2020-03-10T09:31:05", "2020-03-10T10:00", "2020-03-10T10:01"]


def test_messages_are_keyed_and_decodable(spark, edge_root):
    rows = publish.intraday_batch_publish_job(spark, edge_root).collect()
    # AAPL lacks a time zone key, so none of its bars is published; IBM has
    # no interval key, which is allowed and gives a null interval.
    assert {r.key.split("@")[0] for r in rows} == {"MSFT", "IBM"}
    for r in rows:
        rec = dict(zip(RECORD_FIELDS, decode_record(r.value)))
        assert r.key == f"{rec['symbol']}@{rec['timestamp']}"
        assert r.attributes == {"uniqueId": r.key}
        assert r.publish_time == dt.datetime(2020, 3, 10, 14, 0)
        assert rec["interval"] == (None if rec["symbol"] == "IBM" else "1min")


def test_publish_rejects_carry_reasons(spark, edge_root):
    _, rejects = publish.publish_messages(spark, edge_root, publish.through_date)
    reasons = Counter(r.reason for r in rejects.collect())
    # The AAPL response lacks a key, which is reported for all its bars.
    assert reasons["null bar field: close"] == 1
    assert reasons["missing metadata: 6. Time Zone"] == 8


def test_daily_archive_rerun_replaces_its_partitions(spark, sf0001, scratch):
    path, rejects = os.path.join(scratch, "archive"), os.path.join(scratch, "rejects")
    archive.run_daily_archive(spark, sf0001, path, rejects)
    records = archive.daily_archive_job(spark, sf0001)
    run_date = records.agg(F.max("run_date")).first()[0]
    before = archive.read_archive(spark, path, run_date).count()
    archive.run_daily_archive(spark, sf0001, path, rejects, run_dates=[run_date])
    back = archive.read_archive(spark, path, run_date)
    assert back.count() == before == records.where(F.col("run_date") == run_date).count()
    assert back.groupBy("symbol", "timestamp").count().where("count > 1").count() == 0


def test_avro_json_round_trip_and_rejects(spark, sf0001):
    exported = archive.export_avro_json(spark, sf0001)
    # Made-up malformed documents: missing fields, a bare interval, bad JSON.
    bad = spark.createDataFrame([
        ("x", '{"metadata": {"symbol": "A"}, "timestamp": "t"}'),
        ("y", '{"metadata": {"information": "i", "symbol": "A", "lastRefreshed": "l", "interval": "1min", '
              '"outputSize": "o", "timeZone": "z"}, "timestamp": "t", "open": 1, "high": 1, "low": 1, '
              '"close": 1, "volume": 1}'),
        ("z", "not json"),
    ], "file_name string, json string")
    records, rejects = archive.from_avro_json(exported.unionByName(bad))
    original = read_table(spark, sf0001, "archive_records").select(
        "file_name", *[F.col(f"metadata.{f}").alias(f) for f in RECORD_FIELDS[:6]],
        "timestamp", "open", "high", "low", "close", "volume")
    assert records.exceptAll(original).count() == 0 and original.exceptAll(records).count() == 0
    assert sorted(r.file_name for r in rejects.collect()) == ["x", "y", "z"]


def test_interval_is_a_typed_union_in_json(spark, sf0001):
    docs = archive.to_avro_json(spark.createDataFrame(
        [("f", ("i", "S", "l", "1min", "o", "z"), "2020-03-10T09:31", 1.0, 2.0, 0.5, 1.5, 7),
         ("g", ("i", "S", "l", None, "o", "z"), "2020-03-10T09:31", 1.0, 2.0, 0.5, 1.5, 7)],
        TABLES["archive_records"])).collect()
    parsed = {d.file_name: json.loads(d.json) for d in docs}
    assert parsed["f"]["metadata"]["interval"] == {"string": "1min"}
    assert parsed["g"]["metadata"]["interval"] is None


def _within_rank(values, reported, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values, start=1) if v == reported]
    return ranks and min(abs(r - q * n) for r in ranks) <= tol * n + 1


def test_publish_latency_quantiles_within_rank_error(spark, sf001):
    lags = intraday._lags(spark, sf001).select(
        F.to_date("bar_time").alias("day"),
        (F.timestamp_diff("MICROSECOND", "bar_time", "_local") / 1e6).alias("lag")).toPandas()
    for row in intraday.publish_latency_quantiles(spark, sf001).collect():
        values = lags[lags.day == row.day].lag.tolist()
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _within_rank(values, v, q)


def test_volume_quantiles_within_rank_error(spark, sf001):
    bars = daily._with_sector(spark, sf001, daily.daily_bars(spark, sf001)).toPandas()
    for row in daily.approx_volume_quantiles(spark, sf001).collect():
        group = bars[bars.sector.isna()] if row.sector is None else bars[bars.sector == row.sector]
        values = group.volume.tolist()
        assert row.n == len(values)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            assert _within_rank(values, v, q)


def test_distinct_estimates_within_two_percent(spark, sf001):
    msgs = reference.messages(sf001)
    msgs = msgs[msgs.key.str.contains("@")]
    msgs["day"] = msgs.key.str.rsplit("@", n=1).str[1].str[:10]
    msgs["sym"] = msgs.key.str.rsplit("@", n=1).str[0]
    exact = msgs.groupby("day").agg(n=("key", "size"), keys=("key", "nunique"), syms=("sym", "nunique"))
    for row in intraday.approx_distinct_keys_per_day(spark, sf001).collect():
        e = exact.loc[row.day.isoformat()]
        assert row.n_messages == e.n
        assert abs(row.approx_keys - e["keys"]) <= 0.02 * e["keys"]
        assert abs(row.approx_symbols - e.syms) <= 0.02 * e.syms


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_duplicate_publication_stats(spark, data_dir, odd, root_name):
    root = odd if root_name == "odd" else os.path.join(data_dir, root_name)
    decoded = reference.decode_frame(reference.messages(root))
    decoded["sym"] = decoded.key.map(lambda k: k.rsplit("@", 1)[0] if "@" in k else None)
    decoded["day"] = decoded.key.map(lambda k: k.rsplit("@", 1)[1][:10] if "@" in k else None)
    want = {}
    for (sym, day), g in decoded.groupby(["sym", "day"], dropna=False):
        try:
            day = dt.date.fromisoformat(day) if isinstance(day, str) else None
        except ValueError:
            day = None
        revised = sum(1 for _, k in g[g.reason.isna()].groupby("key")
                      if len(set(zip(k.open, k.high, k.low, k.close, k.volume))) > 1)
        prev = want.get((sym, day), (0, 0, 0))
        want[(sym if isinstance(sym, str) else None, day)] = (
            prev[0] + len(g), prev[1] + g.key.nunique(), prev[2] + revised)
    got = {(r.symbol, r.day): (r.n_messages, r.n_keys, r.n_revised_keys)
           for r in intraday.duplicate_publication_stats(spark, root).collect()}
    assert got == want


def test_interval_collisions(spark, sf001):
    decoded = reference.decode_frame(reference.messages(sf001))
    ok = decoded[decoded.reason.isna()]
    want = {}
    for key, g in ok.groupby("key"):
        values = set(g.interval.where(g.interval.notna(), None))
        if len(values) > 1:
            want[key] = (sorted(v for v in values if v is not None) + ([None] if None in values else []), len(g))
    got = {r.key: (list(r.intervals), r.n_messages) for r in intraday.interval_collisions(spark, sf001).collect()}
    assert got == want


def test_unknown_symbols(spark, sf001):
    import pandas as pd

    tickers = pd.read_parquet(os.path.join(sf001, "tickers.parquet")).symbol
    listed = set(tickers)
    normalized = {s.strip().upper(): s for s in tickers}
    decoded = reference.decode_frame(reference.survivors(sf001))
    ok = decoded[decoded.reason.isna() & ~decoded.symbol.isin(listed)]
    want = {s: (len(g), g.timestamp.min(), g.timestamp.max(), normalized.get(s.strip().upper()))
            for s, g in ok.groupby("symbol")}
    got = {r.symbol: (r.n_records, r.first_t, r.last_t, r.suggestion)
           for r in intraday.unknown_symbols(spark, sf001).collect()}
    assert got == want


def test_current_cells_and_warehouse_rows(spark, sf0001):
    decoded = reference.decode_frame(reference.survivors(sf0001))
    ok = decoded[decoded.reason.isna()]
    cells = {(r.row_key, r.family, r.qualifier): r.value for r in streams.current_cells(spark, sf0001).collect()}
    expected_cells = sum(12 if i is not None else 11 for i in ok.interval)
    assert len(cells) == expected_cells
    for rec in ok.itertuples(index=False):
        row_key = f"{rec.timestamp}-{rec.symbol}"
        assert cells[(row_key, "StockRecord", "volume")] == str(int(rec.volume))
        assert float(cells[(row_key, "StockRecord", "close")]) == rec.close
        assert cells[(row_key, "StockRecord-Metadata", "symbol")] == rec.symbol
    import pandas as pd

    rows = {r.key: json.loads(r.json) for r in streams.warehouse_json_rows(spark, sf0001).collect()}
    listed = set(pd.read_parquet(os.path.join(sf0001, "tickers.parquet")).symbol)
    routed = ok[ok.symbol.isin(listed)]
    assert set(rows) == set(routed.key)
    for rec in routed.itertuples(index=False):
        doc = rows[rec.key]
        assert doc["close"] == rec.close and doc["volume"] == int(rec.volume)
        assert ("interval" in doc["metadata"]) == (rec.interval is not None)


def test_single_table_append_requires_existing_table(spark, sf0001, scratch):
    messages = read_table(spark, sf0001, "topic_messages")
    with pytest.raises(FileNotFoundError):
        streams.append_single_table(spark, messages, os.path.join(scratch, "missing"))
    assert not os.path.exists(os.path.join(scratch, "missing"))
    table = os.path.join(scratch, "table")
    # Target columns in another order than the records: matched by name.
    columns = list(reversed(streams.SINGLE_TABLE_COLUMNS))
    types = {"publish_time": "timestamp", "open": "double", "high": "double", "low": "double",
             "close": "double", "volume": "bigint"}
    spark.createDataFrame([], ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)).write.parquet(table)
    streams.append_single_table(spark, messages, table)
    back = spark.read.parquet(table)
    assert back.columns == columns
    assert {r.key for r in back.collect()} == reference.routed_keys(sf0001, None)
