"""Golden values of the shared expressions and the warehouse formats."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.expressions import (
    bar_time_text,
    cell_row_key,
    java_double_text,
    message_id,
    parse_bar_time,
    wall_clock,
)
from tickerflow.operators.warehouse import TIME_OF_DAY, to_warehouse_json
from tickerflow.operators.routing import parse_symbols
from tickerflow.plans.archive import object_run_date, object_symbol


def _one(spark, expr, data, ddl):
    return [r[0] for r in spark.createDataFrame(data, ddl).select(expr).collect()]


def test_bar_time_text(spark):
    times = [(dt.datetime(2020, 3, 10, 9, 31),), (dt.datetime(2020, 3, 10, 10, 0),),
             (dt.datetime(2020, 3, 10, 9, 31, 5),)]
    got = _one(spark, bar_time_text("t"), times, "t timestamp_ntz")
    assert got == ["2020-03-10T09:31", "2020-03-10T10:00", "2020-03-10T09:31:05"]


def test_ids_and_row_keys(spark):
    rows = [("MSFT", "2020-03-10T09:31")]
    assert _one(spark, message_id("s", "t"), rows, "s string, t string") == ["MSFT@2020-03-10T09:31"]
    assert _one(spark, cell_row_key("s", "t"), rows, "s string, t string") == ["2020-03-10T09:31-MSFT"]


def test_parse_bar_time_is_strict(spark):
    texts = [("2020-03-10T09:31",), ("2020-03-10T09:31:05",), ("2020-03-10",), ("garbage",), (None,)]
    got = _one(spark, parse_bar_time("t"), texts, "t string")
    assert got == [dt.datetime(2020, 3, 10, 9, 31), dt.datetime(2020, 3, 10, 9, 31, 5), None, None, None]


def test_eastern_date_of_an_instant(spark):
    got = _one(spark, F.to_date(wall_clock("t")), [(dt.datetime(2020, 4, 9, 3, 0, tzinfo=dt.timezone.utc),)],
               "t timestamp")
    assert got == [dt.date(2020, 4, 8)]


def test_java_double_text(spark):
    got = _one(spark, java_double_text("x"), [(1.0,), (1e7,), (12.5,), (0.001,)], "x double")
    assert got == ["1.0", "1.0E7", "12.5", "0.001"]


def test_object_names(spark):
    names = [("stock/2020-04-08/MSFT--00000-of-00001.avro",), ("stock/2020-04-08/BRK-B--00000-of-00001.avro",),
             ("stock/2020-04-08/plain.avro",)]
    assert _one(spark, object_symbol(F.col("n")), names, "n string") == ["MSFT", "BRK-B", "plain"]
    assert _one(spark, object_run_date(F.col("n")), names[:1], "n string") == [dt.date(2020, 4, 8)]


def test_symbol_lists():
    assert parse_symbols("MSFT, AAPL,AAPL,, msft ") == ["MSFT", "AAPL", "msft"]


def test_warehouse_formats(spark):
    target = T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("tod", T.LongType(), True, {TIME_OF_DAY: True}),
        T.StructField("amount", T.DecimalType(38, 9)),
        T.StructField("raw", T.BinaryType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("missing", T.StringType()),
        T.StructField("note", T.StringType()),
    ])
    data = [
        (dt.datetime(2020, 3, 10, 13, 31, 0, 999000, tzinfo=dt.timezone.utc), dt.date(2020, 3, 10), 3723000000,
         decimal.Decimal("12.5"), bytes([0, 1, 2]), None, None),
        (None, None, 3723500000, None, bytes(70), ["a"], "x"),
        (None, None, 3723000001, None, None, [], None),
    ]
    rows = spark.createDataFrame(data, "ts timestamp, day date, tod bigint, amount decimal(38,9), raw binary, "
                                       "tags array<string>, note string")
    docs = [json.loads(r.json) for r in to_warehouse_json(rows, target).collect()]
    assert docs[0] == {"ts": "2020-03-10 13:31:00 UTC", "day": "2020-03-10", "tod": "01:02:03",
                       "amount": "12.500000000", "raw": "AAEC", "tags": []}
    assert docs[1]["tod"] == "01:02:03.500" and len(docs[1]["raw"]) == 96 and "\n" not in docs[1]["raw"]
    assert docs[1]["note"] == "x" and "ts" not in docs[1]
    assert docs[2]["tod"] == "01:02:03.000001"
