"""Job entry points that write: archives, topic appends, history merges,
staging checks, interval warnings and raw response storage."""

from __future__ import annotations

import datetime as dt
import logging
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerflow.plans import archive, publish
from tickerflow.sources import provider
from tickerflow.sources.archive import snapshots
from tickerflow.sources.tables import read_table


def test_fx_archive_writes_avro_and_parquet(spark, sf0001, scratch):
    paths = [os.path.join(scratch, d) for d in ("avro", "parquet", "rejects")]
    archive.run_fx_archive(spark, sf0001, *paths)
    expected = archive.fx_archive_job(spark, sf0001).count()
    for path, fmt in ((paths[0], archive.AVRO), (paths[1], "parquet")):
        back = spark.read.format(fmt).load(path)
        assert back.count() == expected
        assert {"run_date", "pair"} <= set(back.columns)
    # Rerunning replaces the same partitions.
    archive.run_fx_archive(spark, sf0001, *paths)
    assert spark.read.parquet(paths[1]).count() == expected


def test_publish_appends_to_topic(spark, sf0001, scratch):
    topic, rejects = os.path.join(scratch, "topic"), os.path.join(scratch, "rejects")
    publish.run_publish(spark, sf0001, topic, rejects)
    first = spark.read.parquet(topic).count()
    assert first == publish.intraday_publish_job(spark, sf0001).count()
    publish.run_publish(spark, sf0001, topic, rejects, batch=True)
    assert spark.read.parquet(topic).count() == first + publish.intraday_batch_publish_job(spark, sf0001).count()


def test_history_merge_is_idempotent(spark, sf0001):
    snaps = snapshots(read_table(spark, sf0001, "archive_records")).where(F.col("bar_date").isNotNull()).select(
        "symbol", "bar_date", "run_date", "file_name", "open", "high", "low", "close", "volume")
    run_dates = sorted(r.run_date for r in snaps.select("run_date").distinct().collect())
    history = None
    for day in run_dates + run_dates[-1:]:
        history = archive.merge_into_history(history, snaps.where(F.col("run_date") == day))
    merged = history.drop("file_name")
    expected = archive.bar_history_merge(spark, sf0001)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_staging_check_fails_on_missing_symbols(spark, sf0001):
    staged = archive.staged_archive(spark, sf0001).select("run_date", "symbol").distinct().collect()
    day, present = staged[0].run_date, staged[0].symbol
    archive.check_staging(spark, sf0001, day, present)
    with pytest.raises(RuntimeError, match="NOT_STAGED"):
        # A made-up symbol that never lands.
        archive.check_staging(spark, sf0001, day, f"{present}, NOT_STAGED")


def test_raw_responses_are_stored_before_parsing(spark, sf0001, scratch):
    requests = read_table(spark, sf0001, "fetch_requests")

    def always_busy(request, attempt):
        return {"http_status": 429, "error": "rate limited"}

    raw = provider.fetch_raw_responses(requests, always_busy, max_attempts=3, backoff_seconds=0.0,
                                       calls_per_second=1000.0, parallelism=2)
    path = os.path.join(scratch, "raw")
    provider.store_raw_responses(raw, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 3 * requests.count()
    assert stored.groupBy("request_id").agg(F.max("attempt").alias("a")).where("a != 2").count() == 0


def test_responses_are_handed_on_before_all_are_fetched():
    """Made-up requests in one batch; a task keeps only the responses of the last few of them."""
    calls = []

    def fetch(request, attempt):
        calls.append(request["request_id"])
        bar = {"dateTime": dt.datetime(2025, 11, 4), "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": 1}
        return {"http_status": 200, "metadata": {"2. Symbol": "A"}, "bars": [bar] * 1000}

    requests = pa.RecordBatch.from_pydict({"request_id": list(range(50)), "symbol": ["A"] * 50})
    schema = to_arrow_schema(StructType.fromDDL(provider.RAW_RESPONSE_SCHEMA))
    responses = provider._responses([requests], fetch, 4, 0.0, 0.0, schema)
    first = next(responses)
    assert len(calls) == first.num_rows <= 10
    ids = first.column("request_id").to_pylist() + [k for batch in responses for k in batch.column("request_id").to_pylist()]
    assert ids == calls == list(range(50))


def test_manifest_edge_names(spark, scratch):
    from tickerflow.schemas import TABLES

    t = dt.datetime(2020, 4, 8, 13, 0, tzinfo=dt.timezone.utc)
    # Made-up storage notifications.
    rows = [
        (1, "b", "stock/2020-04-08/MSFT--00000-of-00001.avro", 10, "OBJECT_FINALIZE", t),
        (2, "b", "stock/2020-04-08/MSFT--00000-of-00001.avro", 10, "OBJECT_FINALIZE", t + dt.timedelta(1)),
        (3, "b", "stock/2020-04-08/BRK-B--00000-of-00001.avro", 10, "OBJECT_FINALIZE", t),
        (4, "b", "stock/2020-04-08/a.avro.tmp-1", 10, "OBJECT_FINALIZE", t),
        (5, "b", "stock/2020-04-08/X-manifest-notavro", 10, "OBJECT_FINALIZE", t),
        (6, "b", "stock/2020-04-08/GONE--00000-of-00001.avro", 10, "OBJECT_DELETE", t),
        (7, "b", "stock/bad-date/Z.avro", 10, "OBJECT_FINALIZE", t),
    ]
    spark.createDataFrame(rows, TABLES["landed_files"]).write.parquet(os.path.join(scratch, "landed_files.parquet"))
    spark.createDataFrame([], TABLES["archive_records"]).write.parquet(os.path.join(scratch, "archive_records.parquet"))
    got = {r.input_uri: (r.symbol, r.run_date, r.output_location, r.first_seen)
           for r in archive.landed_file_manifest(spark, scratch, "stage").collect()}
    assert got == {
        "b/stock/2020-04-08/MSFT--00000-of-00001.avro":
            ("MSFT", dt.date(2020, 4, 8), "stage/stock/2020-04-08/MSFT", t.replace(tzinfo=None)),
        "b/stock/2020-04-08/BRK-B--00000-of-00001.avro":
            ("BRK-B", dt.date(2020, 4, 8), "stage/stock/2020-04-08/BRK-B", t.replace(tzinfo=None)),
        "b/stock/bad-date/Z.avro": ("Z", None, "stage/stock/bad-date/Z", t.replace(tzinfo=None)),
    }
    # Files that landed without records count as missing.
    missing = archive.staging_completeness_check(spark, scratch, "2020-04-08", "MSFT, BRK-B").collect()
    assert sorted(r.symbol for r in missing) == ["BRK-B", "MSFT"]


def test_polled_session_publishes_520_and_loads_390(spark, scratch):
    from tickerflow.schemas import TABLES
    from tickerflow.streaming import load

    # Made-up provider answers: one symbol, a bar each minute 09:31-16:00
    # New York time, polled every 30 minutes 09:00-16:30 (UTC-4 that day).
    day = dt.datetime(2020, 3, 10)
    bars = [(day + dt.timedelta(hours=9, minutes=31 + i), 1.0, 2.0, 0.5, 1.5, 10) for i in range(390)]
    meta = {"1. Information": "i", "2. Symbol": "MSFT", "3. Last Refreshed": "r", "4. Interval": "1min",
            "5. Output Size": "Compact", "6. Time Zone": "US/Eastern"}
    requests, responses = [], []
    for n in range(16):
        poll = day + dt.timedelta(hours=9, minutes=30 * n)
        received = (poll + dt.timedelta(hours=4)).replace(tzinfo=dt.timezone.utc)
        upto = [b for b in bars if b[0] <= poll][::-1][:100]
        requests.append((n, "MSFT", "TIME_SERIES_INTRADAY", "1min", "compact", received))
        responses.append((n, n, received, 200, None, meta, upto))
    spark.createDataFrame(requests, TABLES["fetch_requests"]).write.parquet(
        os.path.join(scratch, "fetch_requests.parquet"))
    spark.createDataFrame(responses, TABLES["quote_responses"]).write.parquet(
        os.path.join(scratch, "quote_responses.parquet"))
    topic, rejects = os.path.join(scratch, "topic"), os.path.join(scratch, "rejects")
    publish.run_publish(spark, scratch, topic, rejects)
    assert spark.read.parquet(topic).count() == 520
    out = os.path.join(scratch, "load")
    load.run_stream_load(spark, topic, out, "stock", "MSFT")
    assert load.routed_view(spark, out).count() == 390
    assert load.symbol_table(spark, out, "stock", "MSFT").count() == 390
