"""The operators applied to whole tables, one function of (spark, root) each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.decontamination import contamination_report
from tickerflow.llm.language_model import language_model_scores
from tickerflow.llm.line_dedup import drop_repeated_lines
from tickerflow.llm.near_duplicates import near_duplicates
from tickerflow.llm.page_text import extract_pages
from tickerflow.llm.periodic_runs import periodic_runs
from tickerflow.llm.quality_classifier import score_quality
from tickerflow.llm.quality_rules import STATISTICS, document_statistics, judge_quality
from tickerflow.llm.repeated_passages import repeated_passages
from tickerflow.llm.secrets import find_secrets
from tickerflow.llm.source_mixing import DOMAINS, mix_domains
from tickerflow.llm.storage import stored
from tickerflow.llm.url_filter import judge_urls
from tickerflow.llm.vector_codes import compress_vectors

#: Longest match wins; a rule covers its host's subdomains.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), shingle_words=4, percent=80)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    table = stored(document_statistics(_table(spark, root, "documents")), "document-statistics")
    return judge_quality(None, table).select("row.doc_id", *STATISTICS, "base_failed", "kept", "distance")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside a held-out fifth."""
    table = stored(document_statistics(_table(spark, root, "documents")), "document-statistics")
    return score_quality(table, _table(spark, root, "labels"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document has and loses as repeats, and the hash of what stays."""
    left = drop_repeated_lines(_table(spark, root, "documents"))
    return left.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items and words found in every document."""
    return contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its path template."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def domain_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Domain probabilities of every document and the rate that brings the corpus to its target weights."""
    slim = _table(spark, root, "documents").select("doc_id", "text")
    return mix_domains(slim, _table(spark, root, "labels")).select(
        "row.doc_id", "n_words", *(f"p_{k}" for k in DOMAINS), "rate", "copies")


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How usual the words of every document are, given the two before them, in the whole corpus."""
    return language_model_scores(_table(spark, root, "documents"))


def passages_shared_by_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that several documents hold."""
    return repeated_passages(_table(spark, root, "documents"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return find_secrets(_table(spark, root, "documents"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The repetitions in every document, the longest one in full, and hashes of all and of the text without them."""
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        "row.doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha(F.array_join(lines, "")).alias("runs_sha256"), sha(F.col("collapsed")).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A code of eight digits for every vector, its error, the error of all with its label, and the codebooks' hash."""
    codes, books = compress_vectors(_table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    codes = stored(codes.select("row.*", "code", "error"), "vector-codes")
    by_label = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(str(x) for book in books for x in book.ravel())
    return codes.join(by_label, codes.label.eqNullSafe(by_label.of)).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
