"""Routing records to per-symbol tables.

The symbol list is a job parameter (a short text), so it is applied as an
``isin`` filter; when no list is given, records route to every listed
ticker through a semi-join with the ticker table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_symbols(symbols: str | list[str] | None) -> list[str] | None:
    """Comma-separated symbols: trimmed, empty entries dropped, repeats
    once, case kept."""
    if symbols is None:
        return None
    items = symbols.split(",") if isinstance(symbols, str) else list(symbols)
    out: list[str] = []
    for item in items:
        item = item.strip()
        if item and item not in out:
            out.append(item)
    return out


def route(records: DataFrame, spec: str, symbols: list[str] | None, tickers: DataFrame | None = None) -> DataFrame:
    """Records whose symbol exactly equals a listed symbol, with
    ``route = <spec>_<symbol>``."""
    if symbols is not None:
        kept = records.where(F.col("symbol").isin(*symbols))
    elif tickers is not None:
        kept = records.join(tickers.select("symbol").distinct(), "symbol", "left_semi")
    else:
        kept = records
    return kept.withColumn("route", F.concat(F.lit(f"{spec}_"), F.col("symbol")))
