"""Readers for the market-data tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerflow.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def _local_file(path: str) -> bool:
    plain = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(plain)


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files.

    ``path`` is a folder that receives new files; a single local file is
    streamed as the only matching file of its folder.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _local_file(path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
