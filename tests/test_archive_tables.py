"""Stored archive tables: reruns, versions, conversion by path, strict imports, reconciliation and backfill."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from row_codec import read_payload
from tickerflow.plans import archive, backfill, history, reconciliation
from tickerflow.schemas import STOCK_RECORD, TABLES
from tickerflow.sources.archive import snapshots
from tickerflow.sources.tables import read_table
from tickerflow.streaming import landed

NOW = dt.datetime(2025, 11, 5, 14, tzinfo=dt.timezone.utc)


def test_rerun_replaces_a_run_date_with_all_its_symbols(spark, sf001, scratch, monkeypatch):
    path, rejects = os.path.join(scratch, "archive"), os.path.join(scratch, "rejects")
    archive.run_daily_archive(spark, sf001, path, rejects)
    records = archive.daily_archive_job(spark, sf001)
    day = records.groupBy("run_date").agg(F.countDistinct("symbol").alias("n")).orderBy(F.desc("n"), "run_date").first()
    assert day.n > 1
    other, n_rejects = records.where(F.col("run_date") != day.run_date).first().run_date, archive.read_archive_rejects(spark, rejects).count()
    before = archive.read_archive(spark, path, other).count()
    archive.run_daily_archive(spark, sf001, path, rejects)
    assert archive.read_archive_rejects(spark, rejects).count() == n_rejects

    symbol = records.where(F.col("run_date") == day.run_date).agg(F.min("symbol")).first()[0]
    with monkeypatch.context() as patch:  # a crash made up for the test, before the run is published
        patch.setattr(archive, "publish_manifest", lambda *_: (_ for _ in ()).throw(RuntimeError("crash")))
        with pytest.raises(RuntimeError):
            archive.run_daily_archive(spark, sf001, path, rejects, [day.run_date], symbol)
    assert archive.read_archive(spark, path, day.run_date).select("symbol").distinct().count() == day.n
    archive.run_daily_archive(spark, sf001, path, rejects, [day.run_date], symbol)
    assert {r.symbol for r in archive.read_archive(spark, path, day.run_date).collect()} == {symbol}
    assert archive.read_archive(spark, path, other).count() == before


def test_versions_grow_run_by_run(spark, sf0001, scratch):
    snaps = snapshots(read_table(spark, sf0001, "archive_records")).where("run_date is not null")
    days = sorted(r.run_date for r in snaps.select("run_date").distinct().collect())
    parts = [days[:len(days) // 2], days[len(days) // 2:], days[-2:], days[:1]]  # the last two are applied again
    for part in parts:
        table = history.update_versions(spark, os.path.join(scratch, "versions"), snaps.where(F.col("run_date").isin(part)))
    want = history.bar_version_history_job(spark, sf0001)
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0
    known = history.bars_as_of(table, days[-1])
    assert known.count() == known.select("symbol", "bar_date").distinct().count()


def test_conversion_reads_the_named_avro_files_only(spark, scratch, monkeypatch):
    """Objects with odd names, one deleted since, and notifications that come again; all made up."""
    row = lambda close: (("i", "S", "r", None, "o", "z"), "2025-11-04T00:00", 1.0, 2.0, 0.5, close, 7)
    names = ["stock/2025-11-05/A--00000-of-00001.avro", "stock/2025-11-05/B-B--00000-of-00001.avro", "x [1]+{y}*.avro", "stock/2025-11-06/C.avro"]
    for k, name in enumerate(names):
        spark.createDataFrame([row(float(k)), row(float(k))], STOCK_RECORD).coalesce(1).write.format(archive.AVRO).save(f"{scratch}/parts{k}")
        part = next(f for f in os.listdir(f"{scratch}/parts{k}") if f.startswith("part-"))
        os.makedirs(os.path.dirname(f"{scratch}/zone/b/{name}"), exist_ok=True)
        os.rename(f"{scratch}/parts{k}/{part}", f"{scratch}/zone/b/{name}")
    events = lambda *which: spark.createDataFrame(
        [(k, "b", name, 1, "OBJECT_FINALIZE", NOW) for k, name in enumerate(which)], TABLES["landed_files"]).coalesce(1)
    read, real = [], landed.read_avro_objects
    monkeypatch.setattr(landed, "read_avro_objects", lambda s, root, which: read.append(which) or real(s, root, which))
    for batch in (names[:3] + ["gone/2025-11-05/G.avro", "GONE.avro"], names[1:]):
        events(*batch).write.mode("append").parquet(f"{scratch}/events")
        landed.run_landed_load(spark, f"{scratch}/events", f"{scratch}/zone", f"{scratch}/out")
    assert read[1] == [f"b/{names[3]}"]
    rows = sorted((r.file_name, r.symbol, str(r.run_date), r.close) for r in landed.staged_view(spark, f"{scratch}/out").collect())
    assert rows == sorted(2 * [(f"b/{names[0]}", "A", "2025-11-05", 0.0), (f"b/{names[1]}", "B-B", "2025-11-05", 1.0),
                               (f"b/{names[2]}", "x [1]+{y}*", "None", 2.0), (f"b/{names[3]}", "C", "2025-11-06", 3.0)])
    staged = landed.staged_view(spark, f"{scratch}/out")
    listed = spark.createDataFrame([("A",), ("G",)], "symbol string")
    assert [r.symbol for r in reconciliation.unstaged_symbols(staged, "2025-11-05", listed).collect()] == ["G"]


def test_repeated_conversion_leaves_nothing_of_the_one_before(spark, scratch):
    """A made-up batch that stopped, and comes again after one of its two objects was deleted."""
    rows = spark.createDataFrame([("2025-11-05", "A", 1), ("2025-11-05", "B", 2)], "run_date string, symbol string, volume long")
    for batch in (rows, rows.where("symbol = 'A'")):
        landed._replace_batch(batch, f"{scratch}/staged", 0, "run_date", "symbol")
    assert [(r.batch_id, r.symbol, r.volume) for r in spark.read.parquet(f"{scratch}/staged").collect()] == [(0, "A", 1)]


def test_short_object_names_have_no_run_date(spark):
    names = spark.createDataFrame([("A.avro",), ("b/A.avro",), ("b/s/2025-11-05/A.avro",)], "name string")
    assert [r[0] for r in names.select(archive.object_run_date(F.col("name"))).collect()] == [None] * 3
    rows = spark.createDataFrame([("A.avro", None, "2025-11-04T00:00", 1.0, 1.0, 1.0, 1.0, 1)], TABLES["archive_records"])
    assert snapshots(rows).first().run_date is None


def test_import_takes_fields_of_their_own_type_only(spark):
    """Documents made up for the test; each but the first two is wrong in one place."""
    good = ('{"metadata":{"information":"i","symbol":"S","lastRefreshed":"r","interval":null,"outputSize":"o","timeZone":"z"},'
            '"timestamp":"t","open":1,"high":2.5,"low":1e-3,"close":1.0,"volume":7}')
    change = lambda old, new: good.replace(old, new, 1)
    docs = [good, change("null", '{"string":"é"}'), change('"t",', "5,"), change('"S"', '{"a":1}'), change("null", '{"string":5}'),
            change('"interval":null,', ""), good + " x", change(":7", ":7.5"), change(":7", ":null"), good + "," + good, change('"open":1', '"open":"1"'), "[1]", "", None, '"text"']
    records, rejects = archive.from_avro_json(spark.createDataFrame([(str(k), d) for k, d in enumerate(docs)], "file_name string, json string"))
    assert sorted((r.file_name, r.interval, r.low) for r in records.collect()) == [("0", None, 0.001), ("1", "é", 0.001)]
    assert {r.file_name for r in rejects.where("reason is not null").collect()} == {str(k) for k in range(2, len(docs))}


def test_reconciliation_counts_repeats(spark, sf0001):
    expected = archive.staged_archive(spark, sf0001)
    assert reconciliation.staging_differences(expected, expected).count() == 0
    name = expected.agg(F.min("file_name")).first()[0]
    one = expected.where(F.col("file_name") == name)
    n = one.count()
    row = reconciliation.staging_differences(expected, expected.unionByName(one)).first()
    assert (row.file_name, row.n_expected, row.n_missing, row.n_surplus) == (name, n, 0, n)
    with pytest.raises(RuntimeError, match=f"-{n} "):
        reconciliation.check_staged_files(expected, expected.where(F.col("file_name") != name))


def test_backfill_completes_the_topic_once(spark, sf0001, scratch):
    topic = os.path.join(scratch, "topic")
    read_table(spark, sf0001, "topic_messages").write.parquet(topic)
    have = {r.key for r in spark.read.parquet(topic).select("key").collect()}
    want = {}
    for r in read_table(spark, sf0001, "quote_responses").where("http_status = 200 and bars is not null").collect():
        keys = ("1. Information", "2. Symbol", "3. Last Refreshed", "4. Interval", "5. Output Size", "6. Time Zone")
        if (r.metadata or {}).get("4. Interval") != "1min" or any(r.metadata.get(k) is None for k in keys):
            continue
        for place, bar in enumerate(r.bars):
            if bar is not None and None not in tuple(bar):
                t = bar.dateTime.isoformat(timespec="minutes" if bar.dateTime.second == 0 else "seconds")
                key = f"{r.metadata['2. Symbol']}@{t}"
                rank = (r.received_at, r.response_id, -place)
                if key not in have and (key not in want or rank > want[key][0]):
                    want[key] = rank, (*[r.metadata[k] for k in keys], t, *tuple(bar)[1:])
    got = {r.key: (r.publish_time, read_payload(bytes(r.value))[0]) for r in backfill.topic_backfill_job(spark, sf0001).collect()}
    assert got == {key: (rank[0], record) for key, (rank, record) in want.items()}
    backfill.run_backfill(spark, sf0001, topic, os.path.join(scratch, "rejects"))
    assert spark.read.parquet(topic).count() >= len(have) + len(want)
    assert backfill.missing_messages(spark, sf0001, spark.read.parquet(topic))[0].count() == 0
