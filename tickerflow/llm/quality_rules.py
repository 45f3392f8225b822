"""Quality rules: plain limits first, then robust multivariate outliers per language and source.

For every language and source, a minimum-covariance-determinant estimate describes its
usual documents by transformed text statistics: from a start at medians, each step keeps
the half of the documents nearest to the estimate and fits it to them again, so that junk
cannot pull it over while most documents of a group are usual ones.
Documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.gaussians import moment_names, moments, squared_distance, whitened
from tickerflow.llm.storage import stored
from tickerflow.llm.text_statistics import with_statistics

#: Smallest standard deviation taken for each feature, in its own unit.
FLOORS = (0.3, 0.3, 0.08, 0.1, 0.15)
CORE = 0.5
STEPS = 3
#: Makes a covariance of the nearest half consistent for Gaussian data in five dimensions.
CORE_SPREAD = 1.91
#: Documents that stand in for a group's own where it has few, with the moments of its language.
BORROWED = 50.0

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def features() -> list[Column]:
    """Transformed statistics: length, word length, marks, capitals and repetition."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log1p(F.col("n_words").cast("double")), F.col("word_chars") / words, F.sqrt(F.col("n_marks") / words),
            F.sqrt(F.col("n_capitals") / words), F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / words)]


def _groups(df: DataFrame) -> DataFrame:
    """``df`` with the language and source of its rows; a null counts as a value of its own."""
    key = lambda name: F.coalesce(F.concat(F.lit("="), F.col(f"row.{name}").cast("string")), F.lit("")).alias(f"group_{name}")
    return df.select(key("lang"), key("source"), *(c for c in df.columns if not c.startswith("group_")))


def _fitted(sums: DataFrame, spread: float) -> DataFrame:
    """Estimates per group, each with some of its language's moments mixed in."""
    names = moment_names(len(FLOORS))[1:]
    language = sums.groupBy("group_lang").agg(F.sum("s").alias("all"), *(F.sum(c).alias(f"all_{c}") for c in names))
    mixed = sums.join(language, "group_lang").select("group_lang", "group_source", (F.col("s") + BORROWED).alias("s"), *(
        (F.col(c) + BORROWED * F.col(f"all_{c}") / F.greatest("all", F.lit(1.0))).alias(c) for c in names))
    return whitened(mixed, FLOORS, spread)


def fit_usual_documents(statistics: DataFrame) -> DataFrame:
    """The estimate of every language and source, from a table of groups and features x0, x1, ..."""
    x = [F.col(f"x{i}") for i in range(len(FLOORS))]
    keys = ["group_lang", "group_source"]
    # What is joined to all documents is stored first: Spark then sees how small it is, or splits large groups over tasks.
    middle = stored(statistics.groupBy(*keys).agg(*(F.percentile_approx(c, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000)
                                                    .alias(f"q{i}") for i, c in enumerate(x))), "usual-middles")
    distance = sum((((c - F.col(f"q{i}")[1]) / ((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35 + FLOORS[i])) ** 2
                    for i, c in enumerate(x)), F.lit(0.0))
    placed = statistics.join(middle, keys)
    for step in range(STEPS):
        near = stored(placed.select(*keys, *x, distance.alias("distance")), "usual-documents")
        border = stored(near.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("border")), "usual-borders")
        core = near.join(border, keys).where("distance <= border")
        usual = stored(_fitted(core.groupBy(*keys).agg(*moments(x)), CORE_SPREAD), "usual-estimates")
        placed, distance = statistics.join(usual, keys), squared_distance(x)
    return usual


def judge_quality(docs: DataFrame, refer: DataFrame | None = None, min_words: int = 50, max_repeat_percent: int = 50,
                  max_distance: float = 30.0) -> DataFrame:
    """Statistics and verdicts: base_failed, distance and kept, beside ``row``, the document's own columns.

    base_failed is true for texts of fewer than ``min_words`` words, and where more than
    ``max_repeat_percent`` of the words stand in repeated three-word windows.  The others are
    kept if their squared distance from the usual documents of their language and source is
    at most ``max_distance``.  Estimates come from the documents that pass the base limits.

    Null and empty texts fail the base limits.  Null languages and sources form groups of
    their own.  ``refer`` may hold the stored result of ``document_statistics``.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    refer = stored(document_statistics(docs), "document-statistics") if refer is None else refer
    x = [c.alias(f"x{i}") for i, c in enumerate(features())]
    usual = fit_usual_documents(_groups(refer).where(~failed).select("group_lang", "group_source", *x))
    rows = _groups(refer if docs is None else with_statistics(docs))
    judged = rows.join(usual, ["group_lang", "group_source"], "left").withColumn("distance", squared_distance(features()))
    return judged.select("row", *STATISTICS, failed.alias("base_failed"), "distance",
                         (~failed & (F.coalesce("distance", F.lit(0.0)) <= max_distance)).alias("kept"))


def document_statistics(docs: DataFrame) -> DataFrame:
    """The statistics of every document, beside a ``row`` of doc_id, lang and source."""
    found = with_statistics(docs)
    return found.select(F.struct("row.doc_id", "row.lang", "row.source").alias("row"), *(c for c in found.columns if c != "row"))


def reject_poor_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    return judge_quality(docs).where("kept").select("row.*")
