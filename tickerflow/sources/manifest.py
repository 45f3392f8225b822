"""Numbered manifests: which folders of a table hold its current state.

A job that replaces parts of a table writes them to new folders and then
publishes one small file that names them.  Readers take the newest manifest,
so they see a run whole or not at all, and a job that stops half-way changes
nothing.  Tables have one writer at a time, as their checkpoints demand too.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, folder: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    return hadoop, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    _, path, files = _file_system(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def read_manifest(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and content of the newest manifest in ``folder``; (0, {}) before the first."""
    numbers = [int(name[:-5]) for name in entries(spark, folder) if name.endswith(".json") and name[:-5].isdigit()]
    if not numbers:
        return 0, {}
    text = spark.read.text(f"{folder}/{max(numbers):012d}.json", wholetext=True).first()[0]
    return max(numbers), json.loads(text)


def publish_manifest(spark: SparkSession, folder: str, number: int, content: dict) -> None:
    """Make ``content`` the manifest ``number``, in one step; fails if there is one already."""
    hadoop, path, files = _file_system(spark, folder)
    files.mkdirs(path)
    draft, final = hadoop.Path(path, f".{uuid.uuid4().hex}"), hadoop.Path(path, f"{number:012d}.json")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(content).encode("utf-8")))
    stream.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"manifest {number} of {folder} was published by another writer")
