"""URL verdicts from rules and from a tree of path templates.

URLs that a rule decides are labelled examples for the others.  Below each host, paths form a
tree of segments.  Segments that vary from page to page become wildcards, branches whose share
of blocked pages doesn't differ from their siblings' are merged, and a template is rejected
when its smoothed share of blocked pages is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

#: Levels of the tree; what lies deeper counts as part of its last level.
DEPTH = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def _first_match(rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Field ``value`` of the longest rule that fits the columns host and path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule[1].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def _with_wildcards(paths: DataFrame, most_children: int) -> DataFrame:
    """Replace segments by * where a branch has over ``most_children`` of them with few pages each."""
    for level in range(DEPTH):
        at = paths.withColumn("above", F.concat_ws("/", F.slice("template", 1, level))).withColumn(
            "child", F.get("template", F.lit(level)))
        children = at.where("child is not null").groupBy("host", "above", "child").agg(F.sum("pages").alias("pages"))
        variable = children.groupBy("host", "above").agg(F.count("*").alias("n"), F.sum("pages").alias("pages")) \
            .where((F.col("n") > most_children) & (F.col("pages") < 5 * F.col("n"))).select("host", "above", F.lit(True).alias("wild"))
        paths = at.join(variable, ["host", "above"], "left").withColumn("template", F.when(
            F.col("wild") & F.col("child").isNotNull(),
            F.transform("template", lambda x, i: F.when(i == level, F.lit("*")).otherwise(x))).otherwise(F.col("template"))) \
            .select("host", "shape", "template", "pages", "labelled", "blocked")
    return paths


def _rejected_shapes(urls: DataFrame, most_children: int, weight: float, purity: float) -> DataFrame:
    """The (host, shape) pairs whose template is rejected."""
    paths = urls.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("rule").alias("labelled"),
                                              F.count_if(F.col("ruled") == "block").alias("blocked"))
    paths = stored(_with_wildcards(paths.withColumn("template", F.split("shape", "/")), most_children)
                   .withColumn("template", F.concat_ws("/", "template")), "url-templates")
    templates = paths.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")) \
        .withColumn("above", F.regexp_replace("template", "/?[^/]*$", ""))
    siblings = templates.groupBy("host", "above").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    share, pooled = F.col("blocked") / F.col("labelled"), F.col("all_blocked") / F.col("all_labelled")
    similar = (share - pooled) ** 2 <= 4 * (pooled * (1 - pooled) + 0.01) / F.col("labelled")
    merged = templates.join(siblings, ["host", "above"]).where("labelled > 0").select(
        "host", "template", *(F.when(similar, F.col(f"all_{c}")).otherwise(F.col(c)).alias(c) for c in ("labelled", "blocked")))
    total = paths.agg(F.sum("blocked"), F.sum("labelled")).first()
    usual = (total[0] or 0) / max(total[1] or 0, 1)
    rejected = merged.where((F.col("blocked") + weight * usual) / (F.col("labelled") + weight) >= purity)
    return paths.join(rejected.select("host", "template"), ["host", "template"], "left_semi").select("host", "shape").distinct()


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most_children: int = 20, weight: float = 5.0,
               purity: float = 0.7) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of ``pages``.

    ``rules`` are pairs of a verdict and a host with a path, like ("block", "net/es/").  A rule
    fits its host and all subdomains where the path starts with the rule's; the longest wins.
    Other URLs are blocked if their template's share of blocked among ruled pages, smoothed by
    ``weight`` pages of the overall share, is at least ``purity``.  Templates without any ruled
    page are allowed.  Null URLs and those without :// have an empty host and path.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.select("*", _first_match(rules, 1).alias("rule"), _first_match(rules, 0).alias("ruled"))
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "0"), "/"), lambda x: x != "")
    # The last level holds all deeper segments too, kept apart by line feeds.
    deepest = F.concat_ws("\n", F.slice(segments, F.lit(DEPTH), F.greatest(F.size(segments), F.lit(1))))
    shape = F.concat_ws("/", F.slice(segments, 1, DEPTH - 1), F.when(F.size(segments) >= DEPTH, deepest))
    urls = stored(urls.withColumn("shape", shape), "urls")
    rejected = _rejected_shapes(urls, most_children, weight, purity).withColumn("rejected", F.lit(True))
    return urls.join(rejected, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("rejected"), "block"), F.lit("allow")).alias("verdict"))
