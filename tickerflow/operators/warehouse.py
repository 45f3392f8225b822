"""Conforming rows to a warehouse table schema and rendering them as JSON.

The warehouse takes nested JSON rows: fields are matched by name against
the target schema, null fields are left out, a null repeated field becomes
an empty list, and values the warehouse keeps as text are formatted:

* timestamps as ``yyyy-MM-dd HH:mm:ss UTC`` (fraction dropped),
* dates as ``yyyy-MM-dd``,
* times of day (microseconds, tagged in field metadata) as ``HH:mm:ss`` with
  0, 3 or 6 fraction digits, the fewest that are exact,
* decimals at their declared scale,
* bytes as single-line base64.

A target field the row lacks is skipped.  The result is one ``select`` of
built-in expressions followed by ``to_json``, which omits nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field metadata key that marks a LongType column as microseconds of a day.
TIME_OF_DAY = "time_micros"


def timestamp_text(c: Column) -> Column:
    """An instant as UTC text without fraction: ``2020-03-10 13:31:00 UTC``."""
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss 'UTC'")


def time_of_day_text(micros: Column) -> Column:
    """Microseconds of the day as ``HH:mm:ss[.fff|.ffffff]``."""
    seconds = F.floor(micros / 1_000_000)
    base = F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int"),
                           (seconds % 60).cast("int"))
    frac = micros % 1_000_000
    return (
        F.when(frac == 0, base)
        .when(frac % 1000 == 0, F.format_string("%s.%03d", base, (frac / 1000).cast("int")))
        .otherwise(F.format_string("%s.%06d", base, frac.cast("int")))
    )


def base64_text(c: Column) -> Column:
    """Bytes as base64 on one line."""
    return F.regexp_replace(F.base64(c), "[\\r\\n]", "")


def _conform(c: Column, source: T.DataType, target: T.StructField) -> Column:
    dtype = target.dataType
    if isinstance(dtype, T.StructType):
        names = {f.name: f.dataType for f in source.fields} if isinstance(source, T.StructType) else {}
        return F.struct(*[
            _conform(c[f.name], names[f.name], f).alias(f.name) for f in dtype.fields if f.name in names
        ])
    if isinstance(dtype, T.ArrayType):
        element = T.StructField("element", dtype.elementType, True, target.metadata)
        inner = source.elementType if isinstance(source, T.ArrayType) else dtype.elementType
        return F.coalesce(F.transform(c, lambda x: _conform(x, inner, element)), F.array())
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(c)
    if isinstance(dtype, T.DateType):
        return c.cast("string")
    if isinstance(dtype, T.LongType) and target.metadata.get(TIME_OF_DAY):
        return time_of_day_text(c)
    if isinstance(dtype, T.DecimalType):
        return c.cast(dtype).cast("string")
    if isinstance(dtype, T.BinaryType):
        return base64_text(c)
    return c.cast(dtype)


def conform_rows(rows: DataFrame, target: T.StructType, *keep: str) -> DataFrame:
    """Rows matched to ``target`` by name (fields the rows lack are skipped),
    with the ``keep`` columns carried unchanged in front."""
    present = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select(*keep, *[
        _conform(F.col(f.name), present[f.name], f).alias(f.name) for f in target.fields if f.name in present
    ])


def to_warehouse_json(rows: DataFrame, target: T.StructType, *keep: str) -> DataFrame:
    """``keep`` columns and ``json``, the conformed row with nulls omitted."""
    present = {f.name for f in rows.schema.fields}
    conformed = conform_rows(rows, target, *keep)
    fields = [f.name for f in target.fields if f.name in present]
    return conformed.select(*keep, F.to_json(F.struct(*[F.col(c) for c in fields]),
                                             {"ignoreNullFields": "true"}).alias("json"))
