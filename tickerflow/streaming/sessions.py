"""Running volume-weighted price of every session from the message topic.

State is the rollup's: the earliest copy of each message id, per (symbol, day)
of the id.  Whenever a group sees messages it emits what it now adds to each
session, so every micro-batch brings the sessions up to date, a late copy
reaches its own session however old, and an earlier-published copy replaces
what a later one had added.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.expressions import safe_ratio
from tickerflow.streaming.rollup import COPIES_SCHEMA, field, merged_copies, minute_records, start_grouped

STATE_SCHEMA = f"{COPIES_SCHEMA}, emitted array<struct<symbol: string, day: date>>"
PARTIAL_SCHEMA = (
    "group_symbol string, group_day date, symbol string, day date, "
    "turnover double, volume bigint, n_bars bigint, last_t timestamp_ntz"
)
_COLUMNS = [c.split()[0] for c in PARTIAL_SCHEMA.split(", ")]


def _session_state(group_key, frames, state):
    """Merge new copies into the group's state and emit its share of every
    session it feeds; a session it no longer feeds gets a share of no bars."""
    keys, times, payloads, previous = state.get if state.exists else ([], [], [], [])
    copies = merged_copies(zip(keys, times, payloads), frames)
    sessions: dict[tuple, list] = {(e["symbol"], e["day"]): [0.0, 0, 0, pd.NaT] for e in previous}
    for t, record, _ in minute_records(copies):
        share = sessions.setdefault((field(record, "symbol"), t.date()), [0.0, 0, 0, pd.NaT])
        volume = field(record, "volume")
        typical = (field(record, "high") + field(record, "low") + field(record, "close")) / 3
        share[0] += volume * typical
        share[1] += volume
        share[2] += 1
        share[3] = t if pd.isna(share[3]) else max(share[3], t)
    ids = sorted(copies)
    state.update((ids, [copies[k][0].to_pydatetime() for k in ids], [copies[k][1] for k in ids],
                  [session for session, share in sessions.items() if share[2]]))
    if sessions:
        yield pd.DataFrame([(*group_key, *session, *share) for session, share in sessions.items()], columns=_COLUMNS)


def start_session_vwap(spark: SparkSession, topic_path: str, out: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Start the stream; ``session_vwap_view`` reads the running values from
    ``out`` meanwhile, and a restart with the same ``out`` resumes."""
    return start_grouped(spark, topic_path, out, _session_state, PARTIAL_SCHEMA, STATE_SCHEMA, "sessions",
                         available_now, max_files_per_trigger)


def run_session_vwap(spark: SparkSession, topic_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything on the topic now and stop."""
    query = start_session_vwap(spark, topic_path, out, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def session_vwap_view(spark: SparkSession, out: str) -> DataFrame:
    """Each session's current price: the latest share of every group, added up."""
    log = spark.read.parquet(os.path.join(out, "sessions"))
    latest = log.groupBy("group_symbol", "group_day", "symbol", "day").agg(
        F.max_by(F.struct("turnover", "volume", "n_bars", "last_t"), "batch_id").alias("_r")
    ).select("symbol", "day", "_r.*").where(F.col("n_bars") > 0)
    return latest.groupBy("symbol", "day").agg(
        F.sum("turnover").alias("turnover"), F.sum("volume").alias("volume"),
        F.sum("n_bars").alias("n_bars"), F.max("last_t").alias("last_t"),
    ).select("symbol", "day", safe_ratio(F.col("turnover"), F.col("volume")).alias("vwap"), "volume", "n_bars", "last_t")
