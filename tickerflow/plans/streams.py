"""Stream jobs run to completion over a topic or notification table.

Each function processes everything available with ``trigger(availableNow)``
into a fresh folder under the shared work root (``spark.checkpoint.dir``)
and returns the job's output table read back.  Production runs call the
``start_*`` functions of ``tickerflow.streaming`` with a fixed output folder
and a continuous trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tickerflow.schemas import RECORD_COLUMNS
from tickerflow.session import new_run_dir
from tickerflow.sources.tables import read_table, table_path
from tickerflow.sources.topic import decoded_survivors, valid_records
from tickerflow.streaming import alerts, landed, load, rollup, sessions

DEFAULT_SPEC = "stock"


def _loaded(spark: SparkSession, root: str, spec: str, stocks) -> str:
    out = new_run_dir(spark, "stream_load")
    tickers = read_table(spark, root, "tickers").select("symbol") if stocks is None else None
    load.run_stream_load(spark, table_path(root, "topic_messages"), out, spec, stocks, tickers=tickers)
    return out


def intraday_stream_load_job(spark: SparkSession, root: str, stocks: str | None = None,
                             spec: str = DEFAULT_SPEC) -> DataFrame:
    """Rows appended to the per-symbol tables by the topic load.

    With no ``stocks`` list every symbol listed in the ticker table is
    routed.  Each symbol's table can then be queried by its name."""
    out = _loaded(spark, root, spec, stocks)
    load.register_symbol_tables(spark, out, spec)
    return load.routed_view(spark, out)


def current_cells(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every cell the topic load wrote."""
    out = _loaded(spark, root, DEFAULT_SPEC, None)
    return load.cells_view(spark, out)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Surviving messages whose payload is not one valid stock record."""
    out = _loaded(spark, root, DEFAULT_SPEC, None)
    return load.rejects_view(spark, out)


def warehouse_json_rows(spark: SparkSession, root: str, stocks: str | None = None,
                        spec: str = DEFAULT_SPEC) -> DataFrame:
    """Warehouse JSON rows of the routed records."""
    out = _loaded(spark, root, spec, stocks)
    return load.warehouse_rows_view(spark, out)


def streaming_bar_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute bars maintained by the streaming rollup."""
    out = new_run_dir(spark, "rollup")
    rollup.run_rollup(spark, table_path(root, "topic_messages"), out)
    return rollup.rollup_view(spark, out)


def streaming_latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """Newest minute bar per symbol maintained by the streaming rollup."""
    out = new_run_dir(spark, "rollup")
    rollup.run_rollup(spark, table_path(root, "topic_messages"), out)
    return rollup.latest_quote_view(spark, out)


def streaming_session_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Each session's volume-weighted price, kept up to date by the message stream."""
    out = new_run_dir(spark, "session_vwap")
    sessions.run_session_vwap(spark, table_path(root, "topic_messages"), out)
    return sessions.session_vwap_view(spark, out)


def streaming_price_alerts(spark: SparkSession, root: str, threshold: float = 0.0075, span_minutes: int = 30) -> DataFrame:
    """Sharp price moves of every symbol on the topic."""
    out = new_run_dir(spark, "price_alerts")
    load.run_stream_load(spark, table_path(root, "topic_messages"), out)
    return alerts.price_alerts_view(spark, out, threshold, span_minutes)


def landed_file_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged Parquet rows produced by converting every landed archive file."""
    out = new_run_dir(spark, "landed")
    records = read_table(spark, root, "archive_records")
    landed.run_landed_load(spark, table_path(root, "landed_files"), records, out)
    return landed.staged_view(spark, out)


# ------------------------------------------------------------- single table

SINGLE_TABLE_COLUMNS = ("key", "publish_time") + RECORD_COLUMNS


def append_single_table(spark: SparkSession, messages: DataFrame, table: str) -> None:
    """Append every decoded, deduplicated record, all symbols, to the
    existing Parquet table at ``table``; columns are matched by name.

    Fails, writing nothing, when the table does not exist.
    """
    try:
        target = spark.read.parquet(table)
    except AnalysisException as exc:
        raise FileNotFoundError(f"target table {table} does not exist") from exc
    records = valid_records(decoded_survivors(messages.select("key", "publish_time", "value")))
    missing = [c for c in target.columns if c not in records.columns]
    if missing:
        raise ValueError(f"target table {table} has columns the records lack: {missing}")
    records.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]).write.mode(
        "append"
    ).parquet(table)

