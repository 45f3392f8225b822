"""Streaming jobs survive restarts: input arrives in several files, in an
order unrelated to publish time, and the job is stopped and resumed from its
checkpoint in between.  Final results must equal the batch statements."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

import reference
from compare import _canon, _close, _sort_key
from tickerflow.plans.archive import staged_archive
from tickerflow.sources.tables import read_table
from tickerflow.streaming import landed, load, rollup, sessions


def _split(frame: pd.DataFrame, folder: str, parts: int, seed: int = 7) -> list[str]:
    """Write ``frame`` as ``parts`` Parquet files with rows assigned at random."""
    os.makedirs(folder, exist_ok=True)
    assign = np.random.default_rng(seed).integers(0, parts, len(frame))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        frame[assign == i].to_parquet(path, index=False)
        paths.append(path)
    return paths


def _stage(paths: list[str], inbox: str, upto: int) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in paths[:upto]:
        target = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir, odd):
    return odd if request.param == "odd" else os.path.join(data_dir, request.param)


def _topic_files(root, scratch):
    frame = pd.read_parquet(os.path.join(root, "topic_messages.parquet"))
    return _split(frame, os.path.join(scratch, "parts"), 4)


def test_stream_load_resumes_without_loss_or_repeats(spark, root, scratch):
    paths = _topic_files(root, scratch)
    inbox, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    _stage(paths, inbox, 2)
    load.run_stream_load(spark, inbox, out, "s", None, max_files_per_trigger=1)
    _stage(paths, inbox, 4)
    load.run_stream_load(spark, inbox, out, "s", None, max_files_per_trigger=1)
    load.run_stream_load(spark, inbox, out, "s", None, max_files_per_trigger=1)

    routed = load.routed_view(spark, out).collect()
    assert len(routed) == len({r.key for r in routed})
    assert {r.key for r in routed} == reference.routed_keys(root, None)
    rejects = {r.key for r in load.rejects_view(spark, out).collect()}
    assert rejects == {r[0] for r in reference.message_rejects(root)}
    cells = load.cells_view(spark, out)
    assert cells.count() == cells.select("row_key", "family", "qualifier").distinct().count()


def test_rollup_resumes_to_batch_result(spark, root, scratch):
    paths = _topic_files(root, scratch)
    inbox, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    _stage(paths, inbox, 1)
    rollup.run_rollup(spark, inbox, out, max_files_per_trigger=1)
    _stage(paths, inbox, 4)
    rollup.run_rollup(spark, inbox, out, max_files_per_trigger=1)
    got = sorted((tuple(_canon(v) for v in r) for r in rollup.rollup_view(spark, out).collect()), key=_sort_key)
    want = sorted((tuple(_canon(v.to_pydatetime() if isinstance(v, pd.Timestamp) else
                               v.item() if hasattr(v, "item") else v) for v in r)
                   for r in reference.resample(root, 5)), key=_sort_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert _close(a, b), (a, b)


def test_session_vwap_resumes_to_batch_result(spark, root, scratch):
    paths = _topic_files(root, scratch)
    inbox, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    _stage(paths, inbox, 1)
    sessions.run_session_vwap(spark, inbox, out, max_files_per_trigger=1)
    _stage(paths, inbox, 4)
    sessions.run_session_vwap(spark, inbox, out, max_files_per_trigger=1)
    got = {(r.symbol, r.day): r for r in sessions.session_vwap_view(spark, out).collect()}
    want = reference.vwap_daily(root)
    last = reference.minute_bars(root).groupby(["symbol", "day"]).t.max()
    assert len(got) == len(want)
    for symbol, day, vwap, volume, n_bars in want:
        row = got[symbol, day]
        assert (row.volume, row.n_bars, pd.Timestamp(row.last_t)) == (volume, n_bars, last[symbol, day])
        assert row.vwap == pytest.approx(vwap, rel=1e-9)


def test_landed_load_converts_each_file_once(spark, root, scratch):
    frame = pd.read_parquet(os.path.join(root, "landed_files.parquet"))
    # Repeat every notification so that each object is announced in two files.
    paths = _split(pd.concat([frame, frame]), os.path.join(scratch, "parts"), 3)
    inbox, out = os.path.join(scratch, "events"), os.path.join(scratch, "out")
    records = read_table(spark, root, "archive_records")
    _stage(paths, inbox, 1)
    landed.run_landed_load(spark, inbox, records, out, max_files_per_trigger=1)
    _stage(paths, inbox, 3)
    landed.run_landed_load(spark, inbox, records, out, max_files_per_trigger=1)
    landed.run_landed_load(spark, inbox, records, out, max_files_per_trigger=1)
    got = landed.staged_view(spark, out)
    want = staged_archive(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_after_failure_between_sinks(spark, sf0001, scratch, monkeypatch):
    paths = _topic_files(sf0001, scratch)
    inbox, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    _stage(paths, inbox, 4)
    real_write = load._write_batch
    failed = []

    def failing_write(frame, path, batch_id, partition_by=()):
        # Made-up crash: the routed sink of the second micro-batch fails once,
        # after the survivor and cell sinks of that batch were written.
        if batch_id == 1 and path.endswith("routed") and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated crash between sinks")
        return real_write(frame, path, batch_id, partition_by)

    monkeypatch.setattr(load, "_write_batch", failing_write)
    with pytest.raises(Exception):
        load.run_stream_load(spark, inbox, out, "s", None, max_files_per_trigger=1)
    assert failed == [1]
    monkeypatch.setattr(load, "_write_batch", real_write)
    load.run_stream_load(spark, inbox, out, "s", None, max_files_per_trigger=1)

    routed = load.routed_view(spark, out).collect()
    assert len(routed) == len({r.key for r in routed})
    assert {r.key for r in routed} == reference.routed_keys(sf0001, None)
    cells = load.cells_view(spark, out)
    assert cells.count() == cells.select("row_key", "family", "qualifier").distinct().count()
