"""Judge page addresses by listed rules, and the rest by a tree of path templates per host.

Addresses of a host form a tree of path segments. From the top, a segment that varies (an id, a
title) becomes a wildcard, and so does every branch whose labelled quality does not differ
significantly from its siblings', however many pages it holds. What remains are templates such
as ``/en/*``. A template is rejected when its share of bad pages, smoothed towards its host's
share, reaches a limit.
Only column expressions, aggregates and joins are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.storage import stored
from flowrank.sources.tables import read_table

#: (verdict, host, path) of addresses that need no statistics.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

COMPARABLE = 10       # labelled pages that a branch and its siblings need to be compared
DIFFERENT = 2.58      # standard errors between a branch and its siblings that keep it apart
SMOOTHING = 10.0      # pages with the parent's share of bad ones that are added to each count
BAD_SHARE = 0.5       # smoothed share of bad pages from which a template is rejected


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of an address; both empty without ``://`` or for null."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct (verdict, rule), or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fit = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        fits = F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
                      ).otherwise(fits)
    return fits


def _share(bad: Column, labelled: Column, prior: Column) -> Column:
    return (bad + SMOOTHING * prior) / (labelled + SMOOTHING)


def _comparable(tree: DataFrame, level: int) -> bool:
    """Whether any parent has enough labelled pages to compare its branches at this level."""
    labelled = tree.where(F.size("segments") > level).groupBy("host", "template").agg(F.sum("labelled").alias("n"))
    return not labelled.where(F.col("n") >= 2 * COMPARABLE).isEmpty()


def path_templates(paths: DataFrame) -> DataFrame:
    """Find the template of every path, level by level from the top.

    ``paths`` has one row per host and path, with its labelled and its bad pages. Returns it with
    ``template``. Labelled evidence alone keeps a branch apart, so a small bad section of a large
    host is found too. Levels are gone through as long as any parent's branches can be compared;
    all segments below are wildcards.
    """
    tree = paths.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    sums = [F.sum(c).alias(c) for c in ("labelled", "bad")]
    level = 0
    while _comparable(tree, level):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        inner = tree.where("segment is not null")
        branches = inner.groupBy("host", "template", "segment").agg(*sums)
        parent = (branches.groupBy("host", "template")
                  .agg(*[F.sum(c).alias("all_" + c) for c in ("labelled", "bad")]))
        rest, rest_bad = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") - F.col("bad")
        pooled = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / rest))
        apart = (branches.join(parent, ["host", "template"])
                 .where((F.col("labelled") >= COMPARABLE) & (rest >= COMPARABLE))
                 .where(F.abs(F.col("bad") / F.col("labelled") - rest_bad / rest) > DIFFERENT * error)
                 .select("host", "template", "segment", F.lit(True).alias("apart")))
        step = F.when(F.col("segment").isNull(), "").when(F.col("apart"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        tree = stored(tree.join(apart, ["host", "template", "segment"], "left")
                      .withColumn("template", F.concat("template", step)).drop("segment", "apart"), "url-templates")
        level += 1
    deeper = F.repeat(F.lit("/*"), F.greatest(F.size("segments") - level, F.lit(0)))
    return tree.withColumn("template", F.concat("template", deeper)).drop("segments")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template and bad_share.

    ``labels`` has doc_id, the page's id, and quality, 0 for bad pages. A page without label
    is judged by those with one. A page whose template has no labelled pages is judged by
    its host, and a host without any by all pages. Repeated rows stay repeated.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = (parts.join(quality, parts["page_id"] == quality["doc_id"], "left").groupBy("host", "path")
              .agg(F.count("quality").alias("labelled"),
                   F.count(F.when(F.col("quality") == 0, 1)).alias("bad")))
    tree = stored(path_templates(stored(counts, "url-paths")), "url-tree")
    labelled, bad = tree.agg(F.sum("labelled"), F.sum("bad")).first()
    overall = F.lit((bad or 0) / labelled if labelled else 0.0)
    hosts = tree.groupBy("host").agg(_share(F.sum("bad"), F.sum("labelled"), overall).alias("host_share"))
    templates = (tree.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled"))
                 .join(hosts, "host")
                 .select("host", "template", _share(F.col("bad"), F.col("labelled"), F.col("host_share")).alias("bad_share")))
    judged = tree.select("host", "path", "template").join(templates, ["host", "template"])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (parts.join(judged, ["host", "path"], "left").withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("bad_share") >= BAD_SHARE, "block").otherwise("allow"))
                    .alias("verdict"), "template", "bad_share"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, tables, "pages", ["page_id", "url"]),
                      read_table(spark, tables, "labels", ["doc_id", "quality"]))
