"""Provider responses to stock records, with validation and rejects.

A response is one metadata map and an array of bars.  Mapping it to records
is a projection: numbered metadata keys become named fields, the bar time
becomes record text, prices and volume are copied.  Validation runs on
columns, splitting one frame into valid rows and rejects that carry a reason,
so bad input is quarantined instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.expressions import bar_time_text
from tickerflow.schemas import DAILY_METADATA_KEYS, INTRADAY_METADATA_KEYS, METADATA_FIELDS

BAR_FIELDS = ("dateTime", "open", "high", "low", "close", "volume")


def metadata_columns(metadata: F.Column, keys: dict[str, str]) -> list[F.Column]:
    """Named metadata fields from a numbered provider map; a field with no
    key (``interval`` of daily series) is null."""
    return [
        (metadata[keys[name]] if name in keys else F.lit(None).cast("string")).alias(name)
        for name in METADATA_FIELDS
    ]


def missing_keys(metadata: F.Column, keys: dict[str, str], optional: tuple[str, ...] = ()) -> F.Column:
    """Array of required provider keys that are absent or null."""
    return F.array_compact(F.array(*[
        F.when(metadata[key].isNull(), F.lit(key)) for name, key in keys.items() if name not in optional
    ]))


def null_bar_fields() -> F.Column:
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in BAR_FIELDS]))


def reject_reason(metadata: F.Column, keys: dict[str, str], optional: tuple[str, ...] = ()) -> F.Column:
    """Why a bar cannot become a record, or null when it can."""
    keys_missing = missing_keys(metadata, keys, optional)
    fields_null = null_bar_fields()
    return (
        F.when(F.size(keys_missing) > 0,
               F.concat(F.lit("missing metadata: "), F.array_join(keys_missing, ", ")))
        .when(F.size(fields_null) > 0,
              F.concat(F.lit("null bar field: "), F.array_join(fields_null, ", ")))
    )


def to_records(bars: DataFrame, keys: dict[str, str], *keep: str) -> DataFrame:
    """Flat stock records (metadata flattened by name) from bars with a
    ``metadata`` map column."""
    return bars.select(
        *keep,
        *metadata_columns(F.col("metadata"), keys),
        bar_time_text("dateTime").alias("timestamp"),
        "open", "high", "low", "close", "volume",
    )


def split_valid(frame: DataFrame, reason: F.Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects with a ``reason`` column)."""
    marked = frame.withColumn("reason", reason)
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


DAILY_KEYS = DAILY_METADATA_KEYS
INTRADAY_KEYS = INTRADAY_METADATA_KEYS
