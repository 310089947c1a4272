"""Verdicts on urls from host rules and a tree of path templates. DataFrame functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Verdict for urls of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _first_rule(rules: tuple[Rule, ...], value) -> Column:
    """`value` of the longest rule that fits the columns host and path, else NULL."""
    host = F.concat(F.lit("."), F.col("host"))
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def path_templates(urls: DataFrame, depth: int, max_values: int, max_variety: float) -> DataFrame:
    """(host, parts, template, blocked, labelled) for each host and distinct leading path parts.

    A tree per host is built from the root. A node's parts are generalised into `*` when
    they take more than `max_values` values, or more than a share of `max_variety` of
    its urls; with under three urls, parts with a digit are. Parts past `depth` do not tell templates apart. Paths are counted before the tree is built, so a host
    with many pages is combined before any shuffle.
    """
    parts = F.slice(F.filter(F.split("path", "/"), lambda p: p != ""), 1, depth)
    tree = urls.groupBy("host", parts.alias("parts")).agg(
        F.count(F.when(F.col("label") == "block", 1)).alias("blocked"), F.count("label").alias("labelled"),
        F.count("*").alias("urls"),
    ).withColumn("template", F.lit(""))
    tree = saved(tree)
    for level in range(depth):
        part = F.get("parts", F.lit(level))
        values = tree.groupBy("host", "template", part.alias("part")).agg(F.sum("urls").alias("n"))
        node = values.where("part is not null").groupBy("host", "template").agg(F.count("*").alias("width"), F.sum("n").alias("n"))
        variable = (F.col("width") > max_values) | (F.col("n") >= 3) & (F.col("width") > max_variety * F.col("n")) | (F.col("n") < 3) & part.rlike("[0-9]")
        step = F.when(part.isNull(), "").when(variable, "/*").otherwise(F.concat(F.lit("/"), part))
        tree = saved(tree.join(node, ["host", "template"], "left").withColumn("template", F.concat("template", step)).drop("width", "n"))
    return tree


def judge_templates(tree: DataFrame, smoothing: float, max_deviation: float) -> DataFrame:
    """`tree` with the smoothed share of blocked urls of each template, as `impurity`.

    Branches of different hosts with the same template are merged when their blocked
    share deviates from the template's share over all hosts by at most
    `max_deviation` standard errors; others keep their own counts. Shares are drawn
    towards that of all labelled urls by `smoothing` urls.
    """
    branches = tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    merged = branches.groupBy("template").agg(F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled"))
    total = merged.agg(F.sum("all_blocked").alias("blocked"), F.sum("all_labelled").alias("labelled")).first()
    prior = total.blocked / total.labelled if total.labelled else 0.0
    share = F.col("all_blocked") / F.nullif(F.col("all_labelled"), F.lit(0))
    error = F.sqrt(share * (1 - share) / F.nullif(F.col("labelled"), F.lit(0)))
    own = F.abs(F.col("blocked") / F.nullif(F.col("labelled"), F.lit(0)) - share) > max_deviation * error
    blocked, labelled = (F.when(own, F.col(c)).otherwise(F.col(f"all_{c}")) for c in ("blocked", "labelled"))
    judged = branches.join(merged, "template")
    return tree.select("host", "parts", "template").join(
        judged.select("host", "template", ((blocked + smoothing * prior) / (labelled + smoothing)).alias("impurity")),
        ["host", "template"],
    )


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, depth: int = 3, max_values: int = 20, max_variety: float = 0.6,
    smoothing: float = 10.0, max_deviation: float = 2.0, max_impurity: float = 0.5,
) -> DataFrame:
    """`pages` with the host, path, rule, verdict, template and impurity of its column `url`.

    The longest rule that fits decides and labels the url; other urls are judged by
    their path template, which is blocked when its smoothed share of blocked urls is
    above `max_impurity`. A NULL url, or one without `://`, has an empty host and
    path and is judged by the template of empty paths. Repeated rows are judged
    alike and all stay. Columns of `pages` with these names are replaced.
    """
    made = ["host", "path", "rule", "verdict", "template", "impurity"]
    urls = pages.drop(*made).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    label = _first_rule(rules, lambda r: r.verdict)
    tree = path_templates(urls.select("host", "path", label.alias("label")), depth, max_values, max_variety)
    judged = judge_templates(tree, smoothing, max_deviation)
    parts = F.slice(F.filter(F.split("path", "/"), lambda p: p != ""), 1, depth)
    found = urls.withColumn("_parts", parts).join(
        judged.select(F.col("host").alias("_host"), F.col("parts").alias("_tree_parts"), "template", "impurity"),
        (F.col("host") == F.col("_host")) & (F.col("_parts") == F.col("_tree_parts")), "left",
    )
    method = F.when(F.col("impurity") > max_impurity, "block").otherwise("allow")
    return found.withColumns(
        {"rule": _first_rule(rules, lambda r: r.host + r.path), "verdict": F.coalesce(label, method)}
    ).drop("_parts", "_host", "_tree_parts").select(*[c for c in pages.columns if c not in made], *made)
