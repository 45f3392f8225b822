"""Comparison of staged files with the archive files they were converted from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.plans.archive import object_run_date, object_symbol


def staging_differences(expected: DataFrame, staged: DataFrame) -> DataFrame:
    """Files whose staged rows differ from the expected ones, with how many rows lack and how many are too many.

    Rows are compared over all columns, partition values included.  Repeats count
    as often as they occur, and nulls are equal.  Both sides are counted in one
    shuffle by whole rows, so a large file spreads over all tasks.
    """
    columns = expected.columns
    both = expected.select(*columns, F.lit(1).alias("_expected"), F.lit(0).alias("_staged")).unionByName(
        staged.select(*columns, F.lit(0).alias("_expected"), F.lit(1).alias("_staged")))
    rows = both.groupBy(*columns).agg(F.sum("_expected").alias("_expected"), F.sum("_staged").alias("_staged"))
    lack = F.col("_expected") - F.col("_staged")
    files = rows.groupBy("file_name").agg(
        F.sum("_expected").alias("n_expected"), F.sum(F.greatest(lack, F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(-lack, F.lit(0))).alias("n_surplus"))
    name = F.regexp_extract("file_name", "^[^/]*/(.*)$", 1)
    return files.where("n_missing > 0 or n_surplus > 0").select(
        "file_name", object_run_date(name).alias("run_date"), object_symbol(name).alias("symbol"),
        "n_expected", "n_missing", "n_surplus")


def check_staged_files(expected: DataFrame, staged: DataFrame) -> None:
    """Fail when any file was converted badly, twice or not at all."""
    rows = staging_differences(expected, staged).orderBy("file_name").limit(1000).collect()
    if rows:
        files = ", ".join(f"{r.file_name} (-{r.n_missing} +{r.n_surplus})" for r in rows)
        raise RuntimeError(f"staged rows differ from their files: {files}")


def unstaged_symbols(staged: DataFrame, run_date, symbols: DataFrame) -> DataFrame:
    """Those of ``symbols`` without staged rows on ``run_date``, by the partition values that staging has.

    A symbol whose file landed but wasn't converted is among them."""
    day = F.lit(str(run_date)).cast("date")
    present = staged.where(F.col("run_date") == day).select("symbol").distinct()
    return symbols.select("symbol").distinct().join(present, "symbol", "left_anti").select(day.alias("run_date"), "symbol")
