"""Judge urls by host rules and by templates learned from labelled urls.

Per host, paths form a tree of segments.  Digits become ``#`` at once; a segment
that recurs in enough urls below its node names a section and stays, at any
depth; all others become ``*``, so that ids and titles fall together.  Sibling templates whose labelled purity does not
differ significantly from that of all siblings together share their labels.  A template is blocked
if its purity, smoothed towards that of its host and of all urls, is too low.

Everything is counted per host and masked path before it is joined, so a host
with a large part of all urls is spread by its paths.

Defined cases: a null url or one without ``://`` has an empty host and path and
belongs to the template of all such urls; hosts without labels take the purity
of all urls, and without any labels every template is allowed; repeated rows
are judged alike.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kargo.session import materialize


@dataclass(frozen=True)
class TemplateRules:
    """How paths are generalised and judged."""

    min_labelled: int = 10  # labelled urls with which a segment stays as it is
    min_urls: int = 1000  # urls with which it stays even if fewer have labels
    similar_z: float = 1.96  # siblings that differ from all together by fewer standard errors are merged
    prior: float = 10.0  # labelled urls that the smoothing counts as
    min_purity: float = 0.5


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule ``host/path`` that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    ``rules`` is a short, hand-kept list of (rule, verdict).
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def masked_path(path: Column) -> Column:
    """The segments of a path, with runs of digits as ``#``."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda s: s != "")


def named_depth(shapes: DataFrame, enough: Column) -> int:
    """Number of segments down to which some host has enough urls for a section; below, none can have its own template."""
    by_depth = shapes.groupBy("host", F.size("mask").alias("depth")).agg(F.sum("n").alias("n"), F.sum("labelled").alias("labelled"))
    deeper = Window.partitionBy("host").orderBy(F.desc("depth"))
    reach = by_depth.select("depth", F.sum("n").over(deeper).alias("n"), F.sum("labelled").over(deeper).alias("labelled"))
    return reach.where(enough).agg(F.max("depth")).first()[0] or 0


def template_verdicts(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Add ``template`` and ``verdict`` to ``shapes``: ``host``, ``mask``, ``n`` urls, ``labelled`` and ``good`` ones."""
    total = shapes.groupBy().agg(F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"))
    tree = shapes.withColumn("node", F.array().cast("array<string>"))
    enough = (F.col("labelled") >= rules.min_labelled) | (F.col("n") >= rules.min_urls)
    for level in range(named_depth(shapes, enough)):
        tree = tree.withColumn("segment", F.get("mask", F.lit(level)))
        children = tree.where("segment IS NOT NULL").groupBy("host", "node", "segment").agg(F.sum("n").alias("n"), F.sum("labelled").alias("labelled"))
        named = children.where(enough).select("host", "node", "segment", F.lit(True).alias("stays"))
        step = F.when(F.col("stays"), F.array("segment")).when(F.col("segment").isNotNull(), F.array(F.lit("*"))).otherwise(F.array())
        tree = tree.join(named, ["host", "node", "segment"], "left").withColumn("node", F.concat("node", step)).drop("segment", "stays")
        tree = materialize(tree)

    templates = tree.groupBy("host", "node").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("good").alias("host_good"))
    smooth = lambda good, n, towards: (good + rules.prior * towards) / (n + rules.prior)
    overall = F.coalesce(F.col("all_good") / F.nullif(F.col("all_labelled"), F.lit(0)), F.lit(1.0))
    host_purity = smooth(F.col("host_good"), F.col("host_labelled"), overall)
    purity = smooth(F.col("good"), F.col("labelled"), F.col("host_purity"))
    known = (
        templates.join(hosts, "host").crossJoin(F.broadcast(total)).withColumn("host_purity", host_purity)
        .select("host", "node", F.expr("slice(node, 1, greatest(size(node) - 1, 0))").alias("parent"), "labelled", "good", "host_purity")
    )
    branch = known.groupBy("host", "parent").agg(F.sum("labelled").alias("branch_labelled"), F.sum("good").alias("branch_good"))
    branch_purity = smooth(F.col("branch_good"), F.col("branch_labelled"), F.col("host_purity"))
    error = F.sqrt(branch_purity * (1 - branch_purity) * (1 / (F.col("labelled") + rules.prior) + 1 / (F.col("branch_labelled") + rules.prior)))
    compared = materialize(known.join(branch, ["host", "parent"]).withColumn("alike", F.abs(purity - branch_purity) <= rules.similar_z * error))
    pooled = compared.where("alike").groupBy("host", "parent", "alike").agg(F.sum("labelled").alias("all_n"), F.sum("good").alias("all_good"))
    merged = (
        compared.join(pooled, ["host", "parent", "alike"], "left")
        .withColumn("good", F.coalesce("all_good", "good")).withColumn("labelled", F.coalesce("all_n", "labelled"))
        .withColumn("verdict", F.when(purity < rules.min_purity, "block").otherwise("allow"))
    )
    return tree.join(merged.select("host", "node", "verdict"), ["host", "node"]).select(
        "host", "mask", F.concat_ws("/", "host", "node").alias("template"), "verdict"
    )


def judge_urls(
    pages: DataFrame, host_rules: Sequence[tuple[str, str]], good: Column, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """One row per row of ``pages``: ``row`` (all its columns), ``host``, ``path``, ``rule``, ``template``, ``verdict``.

    ``pages`` has ``url``; ``good`` is a boolean column over it, null for urls without a label.
    """
    parsed = pages.select(
        F.struct("*").alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), good.alias("label")
    ).withColumn("mask", masked_path(F.col("path")))
    shapes = parsed.groupBy("host", "mask").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if("label").alias("good")
    )
    learned = template_verdicts(materialize(shapes), rules).withColumnRenamed("verdict", "learned")
    ruled = matching_rule(F.col("host"), F.col("path"), host_rules)
    return parsed.join(learned, ["host", "mask"]).withColumn("ruled", ruled).select(
        "row", "host", "path", F.col("ruled.rule").alias("rule"), "template", F.coalesce("ruled.verdict", "learned").alias("verdict")
    )
