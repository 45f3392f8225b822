"""The topic load over weeks: late copies, compaction, a crash in it, and tables by symbol."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import _canon, _sort_key
from tickerflow.functions.avro_codec import encode_record
from tickerflow.schemas import MESSAGE
from tickerflow.streaming import load

START = dt.datetime(2025, 11, 3, 15, 0, tzinfo=dt.timezone.utc)


def message(symbol: str, day: int, close: float, published: dt.timedelta, payload: bytes | None = None) -> tuple:
    """A made-up message of one bar, with a given close."""
    t = f"2025-11-{day:02d}T10:00"
    record = ("Intraday", symbol, "2025-11-03 10:00:00", "1min", "Compact", "US/Eastern", t, 9.0, 99.0, 1.0, close, 5)
    key = f"{symbol}@{t}"
    return key, encode_record(record) if payload is None else payload, {"uniqueId": key}, START + published


HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
BATCHES = [
    [message("AA", 3, 10.0, HOUR), message("AA", 3, 11.0, 2 * HOUR), message("BB-B", 3, 20.0, HOUR), message("CC", 4, 30.0, HOUR, b"broken")],
    [message("AA", 4, 12.0, DAY), message("BB-B", 3, 20.0, HOUR), message("CC", 4, 31.0, 2 * HOUR)],
    # Weeks later: a copy published before the one that counted so far, one published after it, and one whose first copy was broken.
    [message("AA", 3, 9.5, dt.timedelta()), message("BB-B", 3, 21.0, 30 * DAY), message("CC", 4, 32.0, dt.timedelta())],
    [message("DD.U", 5, 40.0, 31 * DAY)],
]
CLOSES = {"AA@2025-11-03T10:00": 9.5, "AA@2025-11-04T10:00": 12.0, "BB-B@2025-11-03T10:00": 20.0, "CC@2025-11-04T10:00": 32.0, "DD.U@2025-11-05T10:00": 40.0}


def publish(spark, topic: str, batch: list[tuple]) -> None:
    spark.createDataFrame(batch, MESSAGE).coalesce(1).write.mode("append").parquet(topic)


def state(spark, out: str) -> list[list]:
    views = (load.routed_view, load.cells_view, load.rejects_view, load.warehouse_rows_view)
    return [sorted((tuple(_canon(v) for v in r) for r in view(spark, out).collect()), key=_sort_key) for view in views]


def test_views_are_the_same_however_often_logs_are_compacted(spark, scratch):
    topic, runs = os.path.join(scratch, "topic"), {every: os.path.join(scratch, f"out{every}") for every in (0, 1, 2)}
    for k, batch in enumerate(BATCHES):
        publish(spark, topic, batch)
        for every, out in runs.items():
            load.run_stream_load(spark, topic, out, "s")
            if every and k % every == every - 1:
                load.compact(spark, out)
                load.compact(spark, out)  # nothing new
        want = state(spark, runs[0])
        assert all(state(spark, out) == want for out in runs.values())
        if k == 1:
            assert [r[0] for r in want[2]] == ["CC@2025-11-04T10:00"]
    assert {r.key: r.close for r in load.routed_view(spark, runs[1]).collect()} == CLOSES
    assert not want[2] and len(want[1]) == 12 * len(CLOSES)


def test_a_crash_during_compaction_changes_nothing(spark, scratch, monkeypatch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    for batch in BATCHES[:2]:
        publish(spark, topic, batch)
        load.run_stream_load(spark, topic, out, "s")
    before = state(spark, out)

    def crash(*_):  # made up for the test: everything is written, but the manifest isn't
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch:
        patch.setattr(load, "publish_manifest", crash)
        with pytest.raises(RuntimeError):
            load.compact(spark, out)
    assert state(spark, out) == before
    load.compact(spark, out)
    assert state(spark, out) == before


def test_reads_leave_compacted_logs_and_untouched_days_alone(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    for batch in BATCHES[:2]:
        publish(spark, topic, batch)
        load.run_stream_load(spark, topic, out, "s")
    load.compact(spark, out)
    publish(spark, topic, BATCHES[3])
    load.run_stream_load(spark, topic, out, "s")
    logs = load._Logs(spark, out)
    assert logs.open_days == ["2025-11-05"] and logs.newer("routed").count() == 1
    assert logs.unsettled("routed").count() == 1 and logs.base("routed", False).count() == 3
    first = {r.day: r.run for r in spark.read.parquet(f"{out}/base/routed").select("day", "run").distinct().collect()}
    load.compact(spark, out)
    rows = spark.read.parquet(f"{out}/base/routed").where("run <> '{}'".format(next(iter(first.values()))))
    assert [str(r.day) for r in rows.select("day").distinct().collect()] == ["2025-11-05"]


def test_symbols_can_be_queried_by_name(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    publish(spark, topic, BATCHES[0])
    load.run_stream_load(spark, topic, out, "quotes")
    assert load.register_symbol_tables(spark, out, "quotes") == ["quotes_AA", "quotes_BB-B"]
    assert spark.table("quotes_AA").count() == 1
    for batch in BATCHES[1:]:
        publish(spark, topic, batch)
        load.run_stream_load(spark, topic, out, "quotes")
    load.compact(spark, out)
    assert load.register_symbol_tables(spark, out, "quotes") == ["quotes_CC", "quotes_DD.U"]
    assert sorted(r.close for r in spark.sql("SELECT close FROM quotes_AA").collect()) == [9.5, 12.0]
    assert [r.close for r in spark.sql("SELECT close FROM `quotes_DD.U`").collect()] == [40.0]
    plan = spark.sql("EXPLAIN FORMATTED SELECT close FROM quotes_AA").first()[0]
    assert "EqualTo(route,quotes_AA)" in plan


def test_cell_log_has_one_row_for_each_record(spark, scratch):
    publish(spark, f"{scratch}/topic", BATCHES[0])
    load.run_stream_load(spark, f"{scratch}/topic", f"{scratch}/out", "s")
    assert spark.read.parquet(f"{scratch}/out/cells").count() == 2
    assert load.cells_view(spark, f"{scratch}/out").count() == 24
