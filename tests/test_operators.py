"""Operators on small made-up rows: routing, cell upserts, dedup."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerflow.operators.cells import current_cell_values, current_row_cells, records_to_cells, records_to_rows
from tickerflow.operators.routing import parse_symbols, route
from tickerflow.schemas import RECORD_COLUMNS
from tickerflow.sources.topic import earliest_per_key

T0 = dt.datetime(2020, 3, 10, 14, 0)


def _records(spark, symbols, interval="1min"):
    rows = [("info", s, "2020-03-10 10:00:00", interval, "Compact", "US/Eastern", "2020-03-10T09:31",
             1.0, 2.0, 0.5, 1.5, 100) for s in symbols]
    ddl = ", ".join(f"`{c}` {'double' if c in ('open', 'high', 'low', 'close') else 'bigint' if c == 'volume' else 'string'}"
                    for c in RECORD_COLUMNS)
    return spark.createDataFrame(rows, ddl)


def test_routing_trims_and_counts_repeats_once(spark):
    listed = parse_symbols("MSFT, AAPL,AAPL")
    routed = route(_records(spark, ["MSFT", "AAPL", "msft", "TSLA"]), "intraday", listed).collect()
    assert sorted((r.symbol, r.route) for r in routed) == [("AAPL", "intraday_AAPL"), ("MSFT", "intraday_MSFT")]


def test_record_gives_twelve_cells_or_eleven_without_interval(spark):
    with_interval = records_to_cells(_records(spark, ["A"])).collect()
    without = records_to_cells(_records(spark, ["A"], interval=None)).collect()
    assert len(with_interval) == 12 and len(without) == 11
    assert {(c.family, c.qualifier) for c in with_interval if c.family == "StockRecord"} == {
        ("StockRecord", q) for q in ("timestamp", "open", "high", "low", "close", "volume")}
    assert {c.row_key for c in with_interval} == {"2020-03-10T09:31-A"}
    values = {c.qualifier: c.value for c in with_interval}
    assert values["open"] == "1.0" and values["volume"] == "100"


def test_later_publish_wins_and_replays_change_nothing(spark):
    cells = [("k", "StockRecord", "close", "1.5", T0, 0), ("k", "StockRecord", "close", "1.7", T0 + dt.timedelta(1), 1)]
    ddl = "row_key string, family string, qualifier string, value string, publish_time timestamp, batch_id bigint"
    once = current_cell_values(spark.createDataFrame(cells, ddl)).collect()
    twice = current_cell_values(spark.createDataFrame(cells + cells, ddl)).collect()
    assert [r.value for r in once] == ["1.7"] and once == twice


def test_rows_of_cells_give_the_current_value_of_each_cell(spark):
    """Later writes under one row key win cell by cell: a null field leaves the older value."""
    writes = [_records(spark, ["A", "B"]).withColumn("publish_time", F.lit(T0)),
              _records(spark, ["A"], interval=None).withColumns({"publish_time": F.lit(T0 + dt.timedelta(1)), "close": F.lit(7.5)}),
              _records(spark, ["A"]).withColumns({"publish_time": F.lit(T0 + dt.timedelta(1)), "close": F.lit(6.5)})]
    records = writes[0].unionByName(writes[1]).unionByName(writes[2])
    rows = records_to_rows(records, "publish_time")
    assert rows.count() == 4
    got = current_row_cells(rows)
    want = current_cell_values(records_to_cells(records, "publish_time"))
    assert got.columns == want.columns and got.count() == 24
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert [r.value for r in got.where("qualifier = 'close'").orderBy("row_key").collect()][0] == "7.5"


messages = st.lists(
    st.tuples(st.sampled_from(["a@1", "b@2", "c@3"]), st.integers(0, 3), st.binary(min_size=0, max_size=3)),
    min_size=1, max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(messages)
def test_dedup_keeps_earliest_then_smallest_and_is_idempotent(spark, rows):
    data = [(k, T0 + dt.timedelta(minutes=m), v) for k, m, v in rows]
    df = spark.createDataFrame(data, "key string, publish_time timestamp, value binary")
    got = {r.key: (r.publish_time, bytes(r.value)) for r in earliest_per_key(df).collect()}
    want = {}
    for k, t, v in data:
        if k not in want or (t, v) < want[k]:
            want[k] = (t, v)
    assert got == want
    again = earliest_per_key(earliest_per_key(df).select("key", "publish_time", "value"))
    assert {r.key: (r.publish_time, bytes(r.value)) for r in again.collect()} == want
