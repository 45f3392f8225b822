"""Wide-column cells of stock records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.expressions import cell_row_key, java_double_text
from tickerflow.schemas import METADATA_FIELDS

RECORD_FAMILY = "StockRecord"
METADATA_FAMILY = "StockRecord-Metadata"
VALUE_FIELDS = ("timestamp", "open", "high", "low", "close", "volume")


def _cell_text(name: str) -> F.Column:
    if name in ("open", "high", "low", "close"):
        return java_double_text(name)
    return F.col(name).cast("string")


def _columns() -> list[tuple[str, str]]:
    """Family and qualifier of every cell that a record may have."""
    return [(RECORD_FAMILY, f) for f in VALUE_FIELDS] + [(METADATA_FAMILY, f) for f in METADATA_FIELDS]


def _unpivot(rows: DataFrame, keep: tuple[str, ...], cells: list[F.Column]) -> DataFrame:
    return rows.select(*keep, F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def records_to_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Flat records as wide rows under row key ``<timestamp>-<symbol>``.

    Each family is a struct with a text for every qualifier: ``StockRecord``
    of the value fields, ``StockRecord-Metadata`` of the metadata fields.  A
    null field gives no cell.
    """
    return records.select(*keep, cell_row_key("symbol", "timestamp").alias("row_key"), *[
        F.struct(*[_cell_text(f).alias(f) for f in fields]).alias(family)
        for family, fields in ((RECORD_FAMILY, VALUE_FIELDS), (METADATA_FAMILY, METADATA_FIELDS))])


def records_to_cells(records: DataFrame, *keep: str) -> DataFrame:
    """Flat records unpivoted into one row for each cell."""
    return _unpivot(records_to_rows(records, *keep), (*keep, "row_key"), [
        F.struct(F.lit(family).alias("family"), F.lit(f).alias("qualifier"), F.col(f"`{family}`.`{f}`").alias("value"))
        for family, f in _columns()])


def current_row_cells(rows: DataFrame) -> DataFrame:
    """``current_cell_values`` of the cells in wide rows.

    Whole rows are shuffled, and unpivoted only when their cells are settled:
    twelve cells with a key each would take several times the space.
    """
    latest = [F.max(F.when(F.col(f"`{family}`.`{f}`").isNotNull(),
                           F.struct("publish_time", F.col(f"`{family}`.`{f}`").alias("value")))).alias(f"{family}/{f}")
              for family, f in _columns()]
    return _unpivot(rows.repartition("row_key").groupBy("row_key").agg(*latest), ("row_key",), [
        F.struct(F.lit(family).alias("family"), F.lit(f).alias("qualifier"), F.col(f"`{family}/{f}`.value").alias("value"),
                 F.col(f"`{family}/{f}`.publish_time").alias("publish_time")) for family, f in _columns()])


def current_cell_values(cells: DataFrame) -> DataFrame:
    """Current value of every cell: the write with the latest publish_time,
    ties to the greater value.  A max over a struct, so replayed writes
    change nothing."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("publish_time", "value")).alias("_w")
    ).select("row_key", "family", "qualifier", F.col("_w.value").alias("value"),
             F.col("_w.publish_time").alias("publish_time"))

