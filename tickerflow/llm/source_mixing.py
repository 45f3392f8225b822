"""Document rates that bring the corpus to target domain weights.

Domains are soft: a classifier learned from a labelled table gives every document a probability
for each.  Least squares then finds nonnegative rates whose expected tokens per domain match the
targets.  Each step is one distributed sum of a handful of numbers: rates move along the gradient
of the squared misses and are projected to zero or more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.gaussians import class_log_densities, fit_classes
from tickerflow.llm.storage import stored
from tickerflow.llm.text_statistics import computed_once, with_statistics

DOMAINS = ("clean", "toxic", "poor")
TARGETS = {"clean": 0.985, "toxic": 0.01, "poor": 0.005}
FLOORS = (0.3, 0.3, 0.05, 0.1, 0.15)
#: Labelled documents from which the telling words are learned, and how many of those there are.
SAMPLE, LEXICON = 20_000, 60


def domain_of_labels(labels: DataFrame) -> DataFrame:
    """labelled (the doc_id) and domain; a toxic document is toxic whatever its quality, nulls teach nothing."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor") \
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    return labels.select(F.col("doc_id").alias("labelled"), domain.alias("domain")).where("domain is not null") \
        .groupBy("labelled").agg(F.max("domain").alias("domain"))


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "[^\\p{L}]+")


def told_words(text: Column, lexicon: Sequence[str]) -> Column:
    """How many different words of ``lexicon`` a text has, in any case; only those words leave the text."""
    if not lexicon:
        return F.lit(0)
    begins = sorted({word[0] for word in lexicon})
    words = "|".join(f"{first}(?:{'|'.join(word[1:] for word in lexicon if word[0] == first)})" for first in begins)
    found = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(f"(?iu)(?<!\\p{{L}})(?:{words})(?!\\p{{L}})"), F.lit(0))
    return F.size(F.array_distinct(F.transform(found, F.lower)))


def telling_words(docs: DataFrame, domains: DataFrame, size: int = LEXICON, sample: int = SAMPLE) -> list[str]:
    """The words that most set toxic documents apart, by document frequency in a sample of ``sample`` labelled ones."""
    chosen = domains.where("domain <> 'poor'").orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    toxic = F.count_if(F.col("domain") == "toxic")
    totals = chosen.agg(toxic, F.count("*")).first()
    share = (totals[0] + 1) / (totals[1] + 2)
    words = found.select("domain", F.explode_outer(F.array_distinct(_words(F.col("text")))).alias("word")).where("word <> ''") \
        .groupBy("word").agg(toxic.alias("toxic"), F.count("*").alias("n"))
    surprise = (F.col("toxic") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    rows = words.where((F.col("toxic") >= 5) & (F.col("toxic") >= 3 * share * F.col("n"))) \
        .orderBy(surprise.desc(), "word").limit(size).collect()
    return [row.word for row in rows]


def domain_posteriors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), n_words and a probability p_<domain> for each of DOMAINS."""
    domains = domain_of_labels(labels)
    lexicon = telling_words(docs, domains)
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    told = computed_once(told_words(F.col("row.text"), lexicon))
    features = [F.log1p(F.col("n_words").cast("double")), F.col("word_chars") / words, F.sqrt(F.col("n_marks") / words),
                F.sqrt(F.col("n_capitals") / words), F.log1p(told.cast("double"))]
    x = [F.col(f"x{i}") for i in range(len(features))]
    described = stored(with_statistics(docs).select("row", "n_words", *(c.alias(f"x{i}") for i, c in enumerate(features))),
                       "domain-features")
    examples = described.select("row.doc_id", *x).join(domains, F.col("doc_id") == F.col("labelled")).select("domain", *x)
    log_densities = class_log_densities(x, fit_classes(examples, x, "domain", DOMAINS, FLOORS))
    scored = described.select("row", "n_words", *(c.alias(f"d_{k}") for k, c in log_densities.items()))
    top = F.greatest(*(F.col(f"d_{k}") for k in DOMAINS))
    total = sum((F.exp(F.col(f"d_{k}") - top) for k in DOMAINS), F.lit(0.0))
    return scored.select("row", "n_words", *(
        computed_once(F.exp(F.col(f"d_{k}") - top) / total, "double").alias(f"p_{k}") for k in DOMAINS))


def _rate(push: Mapping[str, float]) -> Column:
    return F.greatest(F.lit(0.0), F.lit(1.0) + sum((F.lit(push[k]) * F.col(f"p_{k}") for k in DOMAINS), F.lit(0.0)))


def fit_rates(posteriors: DataFrame, targets: Mapping[str, float] = TARGETS, steps: int = 60, close: float = 1e-3) -> Column:
    """The rate of a document as an expression of its probabilities.

    Tokens are scaled so that the domain with the largest target keeps what it has.  Stops when
    every domain is within ``close`` of all target tokens, or after ``steps``.
    """
    have = posteriors.agg(*(F.sum(F.col("n_words") * F.col(f"p_{k}")).alias(k) for k in DOMAINS)).first()
    have = {k: have[k] or 0.0 for k in DOMAINS}
    main = max(DOMAINS, key=lambda k: targets[k])
    wanted = {k: targets[k] / targets[main] * have[main] for k in DOMAINS}
    push = dict.fromkeys(DOMAINS, 0.0)
    for _ in range(steps):
        got = posteriors.agg(*(F.sum(_rate(push) * F.col("n_words") * F.col(f"p_{k}")).alias(k) for k in DOMAINS)).first()
        miss = {k: wanted[k] - (got[k] or 0.0) for k in DOMAINS}
        if all(abs(miss[k]) <= close * sum(wanted.values()) for k in DOMAINS):
            break
        push = {k: push[k] + (miss[k] / have[k] if have[k] > 0 else 0.0) for k in DOMAINS}
    return _rate(push)


def mix_domains(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """``row``, n_words, the domain probabilities, rate and copies for every row of ``docs``.

    ``copies`` rounds the rate up or down by a hash of the id, so that it is right on average
    for small rates too.

    Null and empty texts have no tokens, and a rate like others with their statistics.  Without
    labels all domains look alike, and every document keeps about the same rate.
    """
    table = domain_posteriors(docs, labels)
    slim = stored(table.select("n_words", *(f"p_{k}" for k in DOMAINS)), "domain-posteriors")
    chance = F.pmod(F.xxhash64(F.col("row.doc_id")), F.lit(1_000_000)) / 1_000_000
    rate = fit_rates(slim, targets)
    return table.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
