"""A document quality classifier: regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed text statistics.  Its covariance is shrunk towards
the common one, factorised once, and the score is the logistic of the difference between the
two classes' log densities, which needs only the cached factors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.gaussians import class_log_densities, fit_classes
from tickerflow.llm.quality_rules import features

FLOORS = (0.3, 0.3, 0.05, 0.1, 0.1)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id as text; a null id isn't held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(statistics: DataFrame, labels: DataFrame, cut: float = 0.3, shrinkage: float = 0.1) -> DataFrame:
    """Quality scores for every row of ``statistics``, learned from ``labels`` outside the held-out fifth.

    ``statistics`` comes from ``document_statistics``; ``labels`` has doc_id and quality (0 or 1).
    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``cut`` on), one row per document.

    Null labels and ids are not learned from; of a document's conflicting labels the lower
    counts.  Null and empty texts are scored by their statistics, which are zero.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).groupBy("doc_id") \
        .agg(F.min("quality").cast("int").alias("quality")).withColumnRenamed("doc_id", "labelled")
    x = [F.coalesce(c, F.lit(0.0)) for c in features()]
    examples = statistics.join(known, F.col("row.doc_id") == F.col("labelled")).select(
        "quality", *(c.alias(f"x{i}") for i, c in enumerate(x)))
    fitted = fit_classes(examples, [F.col(f"x{i}") for i in range(len(x))], "quality", (0, 1), FLOORS, shrinkage)
    density = class_log_densities(x, fitted)
    difference = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), density[1] - density[0]))
    return statistics.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"),
                             (1 / (1 + F.exp(-difference))).alias("score")) \
        .withColumn("predicted", (F.col("score") >= cut).cast("int"))
