"""Gaussian estimates for many groups at once, as Spark aggregates and expressions.

Moments are sums, so partial aggregation makes a group's size irrelevant, and sums of
smaller groups add up to those of larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _pairs(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def moment_names(size: int) -> list[str]:
    return ["s", *(f"s{i}" for i in range(size)), *(f"s{i}_{j}" for i, j in _pairs(size))]


def moments(features: Sequence[Column], weight: Column | None = None) -> list[Column]:
    """Aggregates: the count, the sums and the sums of products of ``features``."""
    weight = F.lit(1.0) if weight is None else weight
    return [F.sum(weight).alias("s"), *(F.sum(weight * x).alias(f"s{i}") for i, x in enumerate(features)),
            *(F.sum(weight * features[i] * features[j]).alias(f"s{i}_{j}") for i, j in _pairs(len(features)))]


def whitened(sums: DataFrame, floors: Sequence[float], spread: float = 1.0) -> DataFrame:
    """Turn moments into means m*, the inverse Cholesky factor w*_* and log_det of each row's covariance.

    Variances are multiplied by ``spread`` and raised by the squares of ``floors``, which keeps
    the covariance of constant features and of tiny groups invertible.
    """
    size = len(floors)
    keys = [c for c in sums.columns if c not in moment_names(size)]
    n = F.greatest("s", F.lit(1e-9))
    df = sums.withColumns({f"m{i}": F.col(f"s{i}") / n for i in range(size)})
    df = df.withColumns({f"c{i}_{j}": (F.col(f"s{i}_{j}") / n - F.col(f"m{i}") * F.col(f"m{j}")) * spread
                         + F.lit(floors[i] ** 2 if i == j else 0.0) for i, j in _pairs(size)})
    for j in range(size):
        left = F.col(f"c{j}_{j}") - _sum([F.col(f"l{j}_{k}") ** 2 for k in range(j)])
        df = df.withColumn(f"l{j}_{j}", F.sqrt(F.greatest(left, F.lit(floors[j] ** 2 / 4))))
        df = df.withColumns({f"l{i}_{j}": (F.col(f"c{i}_{j}") - _sum([F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)]))
                             / F.col(f"l{j}_{j}") for i in range(j + 1, size)})
    for i in range(size):
        df = df.withColumns({f"w{i}_{j}": (F.lit(1.0) if i == j else -_sum([F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}")
                                                                            for k in range(j, i)])) / F.col(f"l{i}_{i}")
                             for j in range(i + 1)})
    log_det = 2 * _sum([F.log(f"l{i}_{i}") for i in range(size)])
    return df.select(*keys, "s", *(f"m{i}" for i in range(size)), *(f"w{i}_{j}" for i, j in _pairs(size)),
                     log_det.alias("log_det"))


def squared_distance(features: Sequence[Column], at: Callable[[str], Column] = F.col) -> Column:
    """The squared Mahalanobis distance from an estimate, whose fields ``at`` finds by name."""
    return _sum([_sum([at(f"w{i}_{j}") * (features[j] - at(f"m{j}")) for j in range(i + 1)]) ** 2
                 for i in range(len(features))])


def fit_classes(examples: DataFrame, features: Sequence[Column], label: str, classes: Sequence,
                floors: Sequence[float], shrinkage: float = 0.1) -> dict:
    """Means, inverse Cholesky factors and log priors of each class, as numbers by class.

    Each class covariance is drawn towards the one of all examples by ``shrinkage``.  Only one
    row per class leaves the executors.  A class without examples gets the estimate of all
    examples and the prior of one example.
    """
    names = moment_names(len(floors))
    rows = {row[label]: row for row in examples.where(F.col(label).isin(list(classes))).groupBy(label)
            .agg(*moments(features)).collect()}
    total = {c: sum(row[c] for row in rows.values()) for c in names}
    count = max(total["s"], 1.0)
    mixed = []
    for k, name in enumerate(classes):
        own = rows.get(name) or {c: total[c] / count for c in names}
        n = own["s"]
        values = [int(k), float(n)]
        mean = [own[f"s{i}"] / n for i in range(len(floors))] if n else [0.0] * len(floors)
        middle = [total[f"s{i}"] / count for i in range(len(floors))]
        values += [float(n * m) for m in mean]
        for i, j in _pairs(len(floors)):
            inner = own[f"s{i}_{j}"] / n - mean[i] * mean[j] if n else 0.0
            outer = total[f"s{i}_{j}"] / count - middle[i] * middle[j]
            values.append(float(n * ((1 - shrinkage) * inner + shrinkage * outer + mean[i] * mean[j])))
        mixed.append(values)
    spark = examples.sparkSession
    schema = "k int, " + ", ".join(f"{c} double" for c in names)
    fitted = {row.k: row.asDict() for row in whitened(spark.createDataFrame(mixed, schema), floors).collect()}
    return {name: fitted[k] | {"log_prior": math.log(max(fitted[k]["s"], 1.0) / (count + len(classes)))}
            for k, name in enumerate(classes)}


def class_log_densities(features: Sequence[Column], fitted: dict) -> dict:
    """For each class, the log of its prior times its density at ``features``, up to a shared constant."""
    return {name: F.lit(one["log_prior"] - one["log_det"] / 2) - squared_distance(features, lambda c, one=one: F.lit(one[c])) / 2
            for name, one in fitted.items()}
