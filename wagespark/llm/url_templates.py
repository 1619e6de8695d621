"""Judge web addresses by rules and by a tree of path templates per host.

A rule such as ``example.org/es/`` fits its host and all subdomains where the
path starts with the rule's path; the longest fitting rule decides. Addresses
without a rule are judged by what labelled addresses of the same host look
like:

1. The path's segments grow a tree. A segment that is common under its parent
   stays as it is; the others (ids, titles, dates) become the wildcard ``*``.
   Segments below level ``DEPTH`` belong to the template that ends there.
2. Templates of one host whose share of blocked labels does not differ
   significantly from the rest of the host are judged together.
3. A template is blocked when its share of blocked labels, smoothed towards
   that of all labels, reaches ``PURITY``.

An address that is null or has no ``://`` has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagespark.llm.tables import settle

DEPTH = 4
COMMON_SHARE = 0.02
COMMON_COUNT = 5
PURITY = 0.8
PRIOR_LABELS = 5.0
SIGNIFICANT_Z = 1.96
ALLOW, BLOCK = "allow", "block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host (``A-Z`` only) and path of an address."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), capitals, capitals.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest rule that fits and its verdict, or null.

    ``rules`` is a short hand-kept list of ``(verdict, "host/path")``.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, template and verdict.

    The addresses that a rule decides are the labels for the others.
    """
    host, path = url_parts(F.col(url))
    rows = (pages.withColumns({"host": host, "path": path})
            .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    with_template, purity = learn_templates(rows, F.col("_rule.verdict") == BLOCK)
    judged = with_template.join(purity, ["host", "template"], "left")
    by_template = F.when(F.col("purity") >= PURITY, BLOCK).otherwise(ALLOW)
    return judged.withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", by_template)}).drop("_rule")


def learn_templates(rows: DataFrame, blocked: Column) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``template``, and the smoothed purity per host and template.

    ``rows`` has host and path; ``blocked`` is true, false, or null without a label.
    """
    rows = rows.withColumns({
        "template": F.lit(""), "_blocked": blocked.cast("int"),
        "_segments": F.filter(F.split("path", "/"), lambda part: part != "")})
    for level in range(DEPTH):
        rows = rows.withColumn("_segment", F.get("_segments", F.lit(level)))
        rows = rows.join(_common_segments(rows), ["host", "template", "_segment"], "left")
        name = F.coalesce(F.when(F.col("_common"), F.col("_segment")), F.lit("*"))
        rows = rows.withColumn("template", F.when(
            F.col("_segment").isNull(), F.col("template")).otherwise(
            F.concat("template", F.lit("/"), name))).drop("_segment", "_common")
    stats = settle(rows.groupBy("host", "template").agg(
        F.count("_blocked").alias("labels"), F.sum("_blocked").alias("bad")).fillna(0))
    return rows.drop("_segments", "_blocked"), _purity(stats)


def _common_segments(rows: DataFrame) -> DataFrame:
    """Segments that are frequent enough under their parent to keep (at most 50 each)."""
    counts = rows.where("_segment is not null").groupBy("host", "template", "_segment").count()
    totals = counts.groupBy("host", "template").agg(F.sum("count").alias("total"))
    return settle(counts.join(totals, ["host", "template"])
                  .where((F.col("count") >= COMMON_COUNT)
                         & (F.col("count") >= COMMON_SHARE * F.col("total")))
                  .select("host", "template", "_segment", F.lit(True).alias("_common")))


def _purity(stats: DataFrame) -> DataFrame:
    totals = stats.groupBy("host").agg(F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"))
    overall = stats.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("labels")), F.lit(0.0))).first()[0]
    rest, rest_bad = F.col("all_labels") - F.col("labels"), F.col("all_bad") - F.col("bad")
    rate = F.try_divide("all_bad", "all_labels")
    spread = F.sqrt(rate * (1 - rate) * (F.try_divide(F.lit(1), "labels") + F.try_divide(F.lit(1), rest)))
    z = F.abs(F.try_divide("bad", "labels") - F.try_divide(rest_bad, rest)) / F.nullif(spread, F.lit(0.0))
    marked = stats.join(totals, "host").withColumn("alike", F.coalesce(z < SIGNIFICANT_Z, F.lit(True)))
    merged = marked.where("alike").groupBy("host").agg(
        F.sum("labels").alias("merged_labels"), F.sum("bad").alias("merged_bad"))
    labels = F.when(F.col("alike"), F.col("merged_labels")).otherwise(F.col("labels"))
    bad = F.when(F.col("alike"), F.col("merged_bad")).otherwise(F.col("bad"))
    return marked.join(merged, "host", "left").select(
        "host", "template",
        ((bad + PRIOR_LABELS * overall) / (labels + PRIOR_LABELS)).alias("purity"))
