"""Statistics of whole texts as Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_of(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are among ``characters``, which are rare in most texts."""
    pattern = "[" + "".join(c if c.isalnum() else f"\\{c}" for c in characters) + "]"
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def computed_once(value: Column, kind: str = "long") -> Column:
    """``value``, marked as nondeterministic: Spark leaves filters above it, and doesn't compute it again in them."""
    return F.coalesce(value.cast(kind), F.rand(0).cast(kind))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``row``, a struct of all columns of ``df``, and the statistics of its text.

    n_words, word_chars, n_symbols, n_marks, n_capitals, n_dup_lines (lines with a word that
    equal an earlier line) and n_repeat_words (words inside three-word windows found twice or
    more in the text).  A null text counts as empty.  Windows are told apart by 64-bit hashes
    that give up their lowest bits for the window's place in the text.
    """
    body = F.coalesce(F.col(f"row.{text}").cast("string"), F.lit(""))
    solid = reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), SPACES, body)
    blank = lambda c: F.btrim(c, F.lit(SPACES)) == ""
    df = df.select(F.struct("*").alias("row")).select(
        "row", F.when(blank(body), F.array().cast("array<string>"))
        .otherwise(F.split(F.btrim(body, F.lit(SPACES)), "[ \\t-\\r]+")).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: ~blank(line)).alias("lines"))
    df = df.select(
        "row", "words", F.size("words").cast("long").alias("n_words"),
        F.length(solid).cast("long").alias("word_chars"),
        count_of(body, SYMBOLS).alias("n_symbols"), count_of(body, MARKS).alias("n_marks"),
        count_of(body, CAPITALS).alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("words"))).alias("bits"))
    counts = [c for c in df.columns if c not in ("words", "bits")]
    high = lambda key: F.call_function("shiftright", key, F.col("bits"))
    low = lambda key: F.call_function("shiftleft", high(key), F.col("bits"))
    windows = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: low(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))).bitwiseOR(i.cast("long")))
    df = df.select(*counts, "bits", F.sort_array(windows).alias("windows"))
    again = F.filter("windows", lambda key, i: F.coalesce(high(key) == high(F.get("windows", i - 1)), F.lit(False))
                     | F.coalesce(high(key) == high(F.get("windows", i + 1)), F.lit(False)))
    df = df.select(*counts, F.sort_array(F.transform(again, lambda key: key - low(key))).alias("places"))
    covered = F.transform("places", lambda place, i: F.least(F.lit(3), F.coalesce(
        F.get("places", i + 1) - place, F.lit(3))).cast("long"))
    return df.select(*counts, computed_once(_total(covered)).alias("n_repeat_words"))
