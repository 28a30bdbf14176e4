"""Blocking urls, with decisions carried over to their aliases.

Rules judge a url by its host and path.  A page that no rule fits takes the
decision of its aliases: addresses joined to it by redirects and canonical
links, found as connected components.  An explicit allow anywhere among the
aliases outweighs a block.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.llm.common import read_table, stored
from takedown_lens.operators.components import connected_components
from takedown_lens.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path, verdict)
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z
    lower-cased; empty for a null url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """From the end of the host to ``?`` or ``#``; empty like the host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address(url: str) -> Column:
    """What names a page: host, path without a closing slash, and the query
    without tracking fields.  Scheme and fragment do not matter."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: ~x.startswith("utm_") & (x != "")), "&")
    return F.when(url_host(url) != "", F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), F.lit("?"), kept))


def resolved(target: str, url: str) -> Column:
    """The full url of a link target written in the page at ``url``."""

    @F.arrow_udf("string")
    def joined(targets: pa.Array, urls: pa.Array) -> pa.Array:
        full = []
        for target, url in zip(targets.to_pylist(), urls.to_pylist()):
            try:
                full.append(urljoin(url or "", unescape(target)))
            except ValueError:  # a host with a stray bracket
                full.append(target)
        return pa.array(full, pa.string())

    return joined(target, url)


def page_links(pages: DataFrame) -> DataFrame:
    """``(address, target, host, path)``: one row per url that a page names as
    its canonical address or redirects to, with the target's host and path."""
    tags = lambda pattern: F.regexp_extract_all("html", F.lit(pattern), 1)
    values = lambda found, pattern: F.transform(found, lambda tag: F.regexp_extract(tag, pattern, 1))
    canonical = values(
        tags(r"""(?is)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)"""), r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
    )
    redirects = values(
        tags(r"""(?is)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)"""), r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""
    )
    named = pages.select("url", F.explode(F.concat(canonical, redirects)).alias("named")).where("named != ''")
    return named.select(address("url").alias("address"), resolved("named", "url").alias("linked")).select(
        "address", address("linked").alias("target"), url_host("linked").alias("host"), url_path("linked").alias("path")
    ).where("address is not null and target is not null")


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)``: the longest rule that fits each
    distinct host and path.  A rule fits its host and all subdomains, where
    the path starts with the rule's."""
    labels = F.split("host", r"\.")
    domain = F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    ))
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict")
    rule = F.concat("domain", "start")
    return (
        places.distinct().withColumn("domain", domain).join(named, "domain").where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), F.col("verdict"))).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def alias_decisions(judged: DataFrame, links: DataFrame) -> DataFrame:
    """``(address, decision)`` for every linked address with a decided alias.
    Addresses without links have none.

    ``judged`` has ``address`` and ``verdict`` per page and link target, null
    where no rule fits; ``links`` has ``address`` and ``target``.
    """
    decided = judged.where("address is not null").groupBy("address").agg(
        F.bool_or(F.col("verdict") == "allow").alias("allowed"), F.bool_or(F.col("verdict") == "block").alias("blocked")
    )
    groups = connected_components(links, "address", "target").withColumnRenamed("node", "address")
    grouped = decided.join(groups, "address")
    decisions = grouped.groupBy("component").agg(
        F.when(F.bool_or("allowed"), "allow").when(F.bool_or("blocked"), "block").alias("decision")
    )
    return grouped.join(decisions, "component").where("decision is not null").select("address", "decision")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page.

    A page that neither a rule nor an alias decides is allowed, as is one
    with no usable url.  Rules also judge link targets that are no pages here.
    """
    checkpoint_dir(pages.sparkSession)
    placed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), address("url").alias("address"))
    links = page_links(pages).checkpoint()
    places = placed.select("host", "path").unionAll(links.select("host", "path"))
    # Stored, so that the planner sees how small the rules are and sends them to
    # the pages; else all pages of a top-level domain would meet in one task.
    fitting = fitting_rules(places, stored(rules, "url-rules"))
    judged = placed.join(fitting, ["host", "path"], "left")
    targets = links.join(fitting, ["host", "path"], "left").select(F.col("target").alias("address"), "verdict")
    decisions = alias_decisions(judged.select("address", "verdict").unionAll(targets), links)
    return judged.join(decisions, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "decision", F.lit("allow")).alias("verdict")
    )


def judge_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)
