"""Daily archive jobs: stored responses to archived snapshots, landed files
to staged Parquet, completeness checks, history merges and Avro JSON.

Archives are written partitioned by (run_date, symbol).  Each run of the daily
archive writes to a folder of its own, and a manifest names the folder that
holds each run date.  So a rerun replaces its run dates as a whole, and readers
see a run complete or not at all.  One job covers all symbols; symbols are data,
not job parameters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.expressions import parse_date, wall_clock
from tickerflow.operators.records import DAILY_KEYS, reject_reason, split_valid, to_records
from tickerflow.operators.routing import parse_symbols
from tickerflow.schemas import (
    EXCHANGE_TZ,
    FX_METADATA_FIELDS,
    METADATA_FIELDS,
    PRICE_FIELDS,
    RECORD_COLUMNS,
)
from tickerflow.session import new_run_dir
from tickerflow.sources.archive import snapshots
from tickerflow.sources.manifest import publish_manifest, read_manifest
from tickerflow.sources.responses import DAILY, explode_bars, successful_responses
from tickerflow.sources.tables import read_table

# Spark's built-in Avro file format, addressed by class name so it loads
# without the short ``avro`` alias being registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

ARCHIVE_COLUMNS = ("run_date", "symbol") + tuple(c for c in RECORD_COLUMNS if c != "symbol")


def daily_archive_records(spark: SparkSession, root: str, run_dates=None, symbols=None):
    """(records, rejects) of the daily archive.

    Per (run_date, symbol) only the latest response counts; the choice is
    made on response rows, before any bar is exploded.  Within it the first
    listed copy of each bar time is kept: one partially aggregated
    ``min(struct(pos, ...))`` per (response, bar time).
    """
    requests = read_table(spark, root, "fetch_requests").select("request_id", "function")
    responses = (
        successful_responses(spark, root).where(F.col("bars").isNotNull())
        .join(requests, "request_id", "left").where(F.col("function") == DAILY)
        .select("response_id", "received_at", "metadata", "bars",
                F.to_date(wall_clock("received_at", EXCHANGE_TZ)).alias("run_date"),
                F.col("metadata")["2. Symbol"].alias("_symbol"))
    )
    if run_dates:
        responses = responses.where(F.col("run_date").isin(*[str(d) for d in run_dates]))
    if symbols:
        responses = responses.where(F.col("_symbol").isin(*parse_symbols(symbols)))
    latest = responses.groupBy("run_date", "_symbol").agg(
        F.max(F.struct("received_at", "response_id")).response_id.alias("response_id")
    )
    chosen = responses.join(latest.select("response_id"), "response_id", "left_semi")
    bars = explode_bars(chosen, "response_id", "run_date", "_symbol", "metadata")
    values = ("open", "high", "low", "close", "volume")
    # run_date and symbol depend on the response; grouping on them is free.
    # The metadata map joins back per response, a table of one row per response.
    first_listed = bars.where(F.col("dateTime").isNotNull()).groupBy(
        "response_id", "run_date", "_symbol", "dateTime"
    ).agg(F.min(F.struct("pos", *values)).alias("_b")).join(
        chosen.select("response_id", "metadata"), "response_id"
    ).select("response_id", "run_date", "_symbol", "metadata", "dateTime", "_b.pos",
             *[F.col(f"_b.{v}").alias(v) for v in values])
    undated = bars.where(F.col("dateTime").isNull()).select(*first_listed.columns)
    valid, rejects = split_valid(first_listed.unionByName(undated), reject_reason(F.col("metadata"), DAILY_KEYS))
    records = to_records(valid, DAILY_KEYS, "run_date").select(*ARCHIVE_COLUMNS)
    rejects = rejects.select("run_date", F.col("_symbol").alias("symbol"), "response_id", "pos", "dateTime",
                             "reason")
    return records, rejects


def daily_archive_job(spark: SparkSession, root: str, run_dates=None, symbols=None) -> DataFrame:
    """Archive rows: one full-history snapshot per run date and symbol."""
    return daily_archive_records(spark, root, run_dates, symbols)[0]


def write_snapshots(rows: DataFrame, path: str, run_dates: list[str], fmt: str) -> None:
    """Make ``rows`` all that the table at ``path`` has for ``run_dates``.

    What the table had for them before is no longer read, also of symbols that
    ``rows`` lacks.  Its files stay until the platform expires them.
    """
    spark = rows.sparkSession
    number, known = read_manifest(spark, f"{path}/_manifest")
    run = uuid.uuid4().hex
    # One shuffle by the partition columns gives one file per partition.
    (
        rows.repartition("run_date", "symbol").write.partitionBy("run_date", "symbol")
        .format(fmt).save(f"{path}/run={run}")
    )
    publish_manifest(spark, f"{path}/_manifest", number + 1, {**known, **dict.fromkeys(run_dates, run)})


def read_snapshots(spark: SparkSession, path: str, schema: str, run_dates=None, fmt: str = AVRO) -> DataFrame:
    """Current rows of the given run dates, or of all; other folders aren't listed."""
    known = read_manifest(spark, f"{path}/_manifest")[1]
    wanted = {d: run for d, run in known.items() if run_dates is None or d in {str(x) for x in run_dates}}
    if not wanted:
        return spark.createDataFrame([], schema)
    rows = spark.read.format(fmt).schema(f"{schema}, run string").option("basePath", path).load(
        [f"{path}/run={run}" for run in sorted(set(wanted.values()))])
    current = F.concat_ws("/", "run", F.col("run_date").cast("string")).isin([f"{run}/{d}" for d, run in wanted.items()])
    return rows.where(current).drop("run")


_ARCHIVE_SCHEMA = ", ".join(
    f"`{c}` {'date' if c == 'run_date' else 'bigint' if c == 'volume' else 'double' if c in PRICE_FIELDS else 'string'}"
    for c in ARCHIVE_COLUMNS)
_REJECTS_SCHEMA = "run_date date, symbol string, response_id bigint, pos int, dateTime timestamp_ntz, reason string"


def read_archive(spark: SparkSession, path: str, run_date) -> DataFrame:
    """One run date of the daily archive."""
    return read_snapshots(spark, path, _ARCHIVE_SCHEMA, [run_date])


def read_archive_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected bars of the latest run of every run date."""
    return read_snapshots(spark, path, _REJECTS_SCHEMA, fmt="parquet")


def run_daily_archive(spark: SparkSession, root: str, archive_path: str, rejects_path: str,
                      run_dates=None, symbols=None) -> None:
    """Archive the stored responses of ``run_dates``, or of all; what they held before is replaced."""
    records, rejects = daily_archive_records(spark, root, run_dates, symbols)
    if run_dates is None:
        days = records.select("run_date").union(rejects.select("run_date")).where("run_date is not null").distinct()
        run_dates = [r.run_date for r in days.collect()]
    names = [str(d) for d in run_dates]
    write_snapshots(records, archive_path, names, AVRO)
    write_snapshots(rejects, rejects_path, names, "parquet")


# ---------------------------------------------------------------- landed files

SHARD_SUFFIX = r"--\d{5}-of-\d{5}\.avro$"


def object_symbol(name: F.Column) -> F.Column:
    """Symbol of an archive object: its file name without the shard suffix
    ``--NNNNN-of-NNNNN.avro`` (or without ``.avro`` when there is none)."""
    last = F.element_at(F.split(name, "/"), -1)
    return F.when(last.rlike(SHARD_SUFFIX), F.regexp_replace(last, SHARD_SUFFIX, "")).otherwise(
        F.regexp_replace(last, r"\.avro$", "")
    )


def object_run_date(name: F.Column) -> F.Column:
    """Run date of an archive object: the date in its second path segment."""
    return parse_date(F.get(F.split(name, "/"), F.lit(1)))


def finished_objects(notifications: DataFrame) -> DataFrame:
    """``file_name`` (``<bucket>/<name>``) of every finished archive object, each once."""
    return finalized_avro_objects(notifications).select(F.concat_ws("/", "bucket", "name").alias("file_name"))


def staged_columns() -> list[F.Column]:
    """Columns of staged rows, from archive records with their ``file_name``."""
    name = F.regexp_extract("file_name", "^[^/]*/(.*)$", 1)
    return [
        object_run_date(name).alias("run_date"), object_symbol(name).alias("symbol"), F.col("file_name"),
        *[F.col(f"metadata.{c}").alias("record_symbol" if c == "symbol" else c) for c in METADATA_FIELDS],
        *[F.col(c) for c in ("timestamp", "open", "high", "low", "close", "volume")],
    ]


def finalized_avro_objects(notifications: DataFrame) -> DataFrame:
    """Finished archive objects: at least one OBJECT_FINALIZE and a name
    ending in ``.avro``; repeats collapse to one row per object."""
    finalized = notifications.where(
        (F.col("event_type") == "OBJECT_FINALIZE") & F.col("name").endswith(".avro")
    )
    return finalized.groupBy("bucket", "name").agg(F.min("event_time").alias("first_seen"))


def landed_file_manifest(spark: SparkSession, root: str, staging_root: str = "staging") -> DataFrame:
    """Each finished archive file once, with symbol, run date, input URI and
    staging output location."""
    objects = finalized_avro_objects(read_table(spark, root, "landed_files"))
    name = F.col("name")
    folder = F.regexp_replace(name, r"/[^/]*$", "")
    folder = F.when(F.instr(name, "/") > 0, folder).otherwise(F.lit(""))
    return objects.select(
        F.concat_ws("/", "bucket", "name").alias("input_uri"),
        object_symbol(name).alias("symbol"),
        object_run_date(name).alias("run_date"),
        F.concat_ws("/", F.lit(staging_root.rstrip("/")), folder, object_symbol(name)).alias("output_location"),
        "first_seen",
    )


def staged_rows(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Archive records of finished objects, flattened, with the object's run
    date and symbol.  Repeats are kept: each file converts unchanged."""
    files = objects.select(F.concat_ws("/", "bucket", "name").alias("file_name"))
    return records.join(files, "file_name").select(*staged_columns())


def staged_archive(spark: SparkSession, root: str) -> DataFrame:
    """What the landed-file conversion stages, computed in batch."""
    objects = finalized_avro_objects(read_table(spark, root, "landed_files"))
    return staged_rows(objects, read_table(spark, root, "archive_records"))


def staging_completeness_check(spark: SparkSession, root: str, run_date=None, symbols=None) -> DataFrame:
    """Expected symbols without staged rows on ``run_date``.

    Defaults: the latest run date that landed, and as expected symbols every
    symbol staged on any run date.
    """
    staged = staged_archive(spark, root).select("run_date", "symbol")
    if run_date is None:
        run_date = staged.agg(F.max("run_date")).first()[0]
    day = F.lit(str(run_date)).cast("date")
    listed = parse_symbols(symbols)
    if listed is None:
        expected = staged.select("symbol").distinct()
    else:
        expected = spark.createDataFrame([(s,) for s in listed], "symbol string")
    present = staged.where(F.col("run_date") == day).select("symbol").distinct()
    return expected.join(present, "symbol", "left_anti").select(day.alias("run_date"), "symbol")


def check_staging(spark: SparkSession, root: str, run_date=None, symbols=None) -> None:
    """Fail when any expected symbol has no staged rows."""
    missing = staging_completeness_check(spark, root, run_date, symbols)
    rows = missing.limit(1000).collect()
    if rows:
        names = ", ".join(r.symbol for r in rows)
        raise RuntimeError(f"staging incomplete for {rows[0].run_date}: {names}")


def bar_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """The history table after all archived snapshots, later run dates overwriting
    earlier ones.  Merging is a max over (run_date, file_name, values), which
    is associative and idempotent, so merging runs in any order or twice
    gives the same table."""
    snaps = snapshots(read_table(spark, root, "archive_records")).where(F.col("bar_date").isNotNull())
    history = update_history(spark, new_run_dir(spark, "bar_history"), snaps)
    return history.select("symbol", "bar_date", "run_date", "open", "high", "low", "close", "volume")


def merge_into_history(history: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert one or more snapshots (``symbol, bar_date, run_date,
    file_name`` and values) into a history table of the same shape."""
    rows = snapshot if history is None else history.unionByName(snapshot)
    values = ("open", "high", "low", "close", "volume")
    return rows.groupBy("symbol", "bar_date").agg(
        F.max(F.struct("run_date", "file_name", *values)).alias("_b")
    ).select("symbol", "bar_date", "_b.run_date", "_b.file_name", *[F.col(f"_b.{v}").alias(v) for v in values])


HISTORY_SCHEMA = "symbol string, bar_date date, run_date date, file_name string, open double, high double, low double, close double, volume bigint"


def read_table_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current version of a table that ``replace_table`` keeps; empty before the first."""
    version = read_manifest(spark, f"{path}/_manifest")[1].get("version")
    return spark.read.schema(schema).parquet(f"{path}/version={version}") if version else spark.createDataFrame([], schema)


def replace_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the new version of a table; readers change over in one step."""
    spark = rows.sparkSession
    number, _ = read_manifest(spark, f"{path}/_manifest")
    version = uuid.uuid4().hex
    rows.write.parquet(f"{path}/version={version}")
    publish_manifest(spark, f"{path}/_manifest", number + 1, {"version": version})


def update_history(spark: SparkSession, path: str, snapshot: DataFrame) -> DataFrame:
    """Upsert ``snapshot`` into the history table at ``path`` and return the table.

    Applying a run date again changes nothing."""
    columns = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]
    replace_table(merge_into_history(read_table_version(spark, path, HISTORY_SCHEMA), snapshot.select(*columns)).select(*columns), path)
    return read_table_version(spark, path, HISTORY_SCHEMA)


# ----------------------------------------------------------------- currencies

def fx_archive_records(spark: SparkSession, root: str):
    """(records, rejects) of the currency archive: one snapshot per run date
    and pair, copies resolved to the greatest by (lastRefreshed, outputSize,
    information, timeZone, open, high, low, close)."""
    quotes = read_table(spark, root, "fx_quotes")
    required = [f for f in FX_METADATA_FIELDS if f != "interval"]
    nulls = F.array_compact(F.array(
        *[F.when(F.col(f"metadata.{f}").isNull(), F.lit(f"metadata.{f}")) for f in required],
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("metadata", "timestamp", "open", "high", "low", "close")],
    ))
    reason = F.when(F.size(nulls) > 0, F.concat(F.lit("null field: "), F.array_join(nulls, ", ")))
    valid, rejects = split_valid(quotes, reason)
    flat = valid.select(
        F.substring("metadata.lastRefreshed", 1, 10).try_cast("date").alias("run_date"),
        *[F.col(f"metadata.{f}").alias(f) for f in FX_METADATA_FIELDS],
        "timestamp", "open", "high", "low", "close",
    )
    resolved = flat.groupBy("run_date", "fromSymbol", "toSymbol", "timestamp").agg(
        F.max(F.struct("lastRefreshed", "outputSize", "information", "timeZone",
                       "open", "high", "low", "close", "interval")).alias("_b")
    )
    records = resolved.select(
        "run_date", F.concat_ws("/", "fromSymbol", "toSymbol").alias("pair"), "fromSymbol", "toSymbol",
        "_b.information", "_b.lastRefreshed", "_b.interval", "_b.outputSize", "_b.timeZone",
        "timestamp", "_b.open", "_b.high", "_b.low", "_b.close",
    )
    return records, rejects


def fx_archive_job(spark: SparkSession, root: str) -> DataFrame:
    return fx_archive_records(spark, root)[0]


def run_fx_archive(spark: SparkSession, root: str, archive_path: str, parquet_path: str, rejects_path: str) -> None:
    """Write the currency archive as Avro and a Snappy Parquet copy, both
    partitioned by (run_date, pair), and quarantine rejects."""
    records, rejects = fx_archive_records(spark, root)
    records = records.repartition("run_date", "pair")
    for path, fmt in ((archive_path, AVRO), (parquet_path, "parquet")):
        (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy").partitionBy("run_date", "pair").format(fmt).save(path))
    # The quotes hold every run, so their rejects replace the ones of earlier runs.
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(rejects_path)


# ------------------------------------------------------------ Avro JSON text

def export_avro_json(spark: SparkSession, root: str) -> DataFrame:
    """Archive records as Avro JSON documents, interval as a typed union."""
    return to_avro_json(read_table(spark, root, "archive_records"))


def to_avro_json(records: DataFrame) -> DataFrame:
    """``file_name, json`` for records with a nested ``metadata`` struct."""
    interval = F.when(F.col("metadata.interval").isNotNull(),
                      F.struct(F.col("metadata.interval").alias("string")))
    metadata = F.struct(*[
        (interval if f == "interval" else F.col(f"metadata.{f}")).alias(f) for f in METADATA_FIELDS
    ])
    doc = F.struct(metadata.alias("metadata"), "timestamp", "open", "high", "low", "close", "volume")
    return records.select("file_name", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


_WRAPPED = (
    "metadata STRUCT<information: STRING, symbol: STRING, lastRefreshed: STRING, "
    "`interval`: STRUCT<string: STRING>, outputSize: STRING, timeZone: STRING>, "
    "`timestamp` STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
)


def _json_type(path: str) -> F.Column:
    """JSON type of a field of the parsed document: STRING, BIGINT, DECIMAL(..), OBJECT<..>; VOID for null, null if absent."""
    return F.schema_of_variant(F.try_variant_get("_v", path.replace("$", "$[0]"), "variant"))


def from_avro_json(docs: DataFrame):
    """(records, rejects) from ``file_name, json`` documents.

    A document fits when it is one JSON object in which every field is present
    with its own JSON type: texts as strings, prices as numbers (or the strings
    NaN, Infinity and -Infinity), volume as a whole number, and ``interval`` as
    null or ``{"string": text}``."""
    # As the one element of a list, a document with anything behind its end doesn't parse, or the list gets longer.
    parsed = docs.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), "json", F.lit("]")))).withColumn("_d", F.from_json("json", _WRAPPED, {"mode": "PERMISSIVE"}))
    texts = [(f"metadata.{f}", f"$.metadata.{f}") for f in METADATA_FIELDS if f != "interval"] + [("timestamp", "$.timestamp")]
    number = r"^(BIGINT|DOUBLE|DECIMAL.*)$"
    fits = {name: _json_type(path) == "STRING" for name, path in texts}
    for name in PRICE_FIELDS:
        special = F.get_json_object("json", f"$.{name}").isin("NaN", "Infinity", "-Infinity")
        fits[name] = _json_type(f"$.{name}").rlike(number) | ((_json_type(f"$.{name}") == "STRING") & special)
    fits["volume"] = (_json_type("$.volume") == "BIGINT") & F.col("_d.volume").isNotNull()
    wrong = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in fits.items()]))
    interval = _json_type("$.metadata.interval")
    good_interval = (interval == "VOID") | (interval == "OBJECT<string: STRING>")
    reason = (
        F.when(F.col("_v").isNull() | F.try_variant_get("_v", "$[1]", "variant").isNotNull() | ~F.coalesce(F.startswith(_json_type("$"), F.lit("OBJECT")), F.lit(False)), F.lit("not a JSON object"))
        .when(F.size(wrong) > 0, F.concat(F.lit("missing or mistyped: "), F.array_join(wrong, ", ")))
        .when(~F.coalesce(good_interval, F.lit(False)), F.lit("interval is not null or {\"string\": text}"))
    )
    valid, rejects = split_valid(parsed, reason)
    records = valid.select(
        "file_name",
        *[(F.col("_d.metadata.interval.string") if f == "interval" else F.col(f"_d.metadata.{f}")).alias(f)
          for f in METADATA_FIELDS],
        *[F.col(f"_d.{c}").alias(c) for c in ("timestamp", "open", "high", "low", "close", "volume")],
    )
    return records, rejects.select("file_name", "json", "reason")


def import_avro_json(docs: DataFrame) -> DataFrame:
    """Typed records from Avro JSON documents; see ``from_avro_json``."""
    return from_avro_json(docs)[0]

