"""Properties: results ignore row order, partitioning and repeated rows
where they should, and sums balance."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takedown_lens.functions import coerce_number
from takedown_lens.operators import clusters, kpis, rankings, trends
from takedown_lens.sources.ingest import ingest_findings
from tests.duckdb_compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_repeats_and_partitioning_do_not_change_distinct_figures(spark, data_root):
    findings = ingest_findings(spark, str(data_root / "odd"))
    doubled = findings.unionByName(findings).repartition(7, "url")
    assert_same_rows(_rows(kpis.summary_kpis(doubled)), _rows(kpis.summary_kpis(findings)))
    assert _rows(rankings.top_fixtures(doubled)) == _rows(rankings.top_fixtures(findings))


def test_monthly_trend_sums_to_row_count(spark, data_root):
    findings = ingest_findings(spark, str(data_root / "odd"))
    total = trends.monthly_trend(findings).agg(F.sum("total_urls")).collect()[0][0]
    assert total == findings.count()
    new = trends.new_urls_per_month(findings).agg(F.sum("new_urls")).collect()[0][0]
    assert new == findings.select("url").distinct().count()


def test_clusters_match_union_find(spark, data_root):
    findings = ingest_findings(spark, str(data_root / "odd"))
    pairs = (
        findings.where((F.col("domain") != "Unknown") & (F.col("url") != "Unknown"))
        .select("url", "domain").distinct().collect()
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_site = {}
    for url, domain in pairs:
        find(domain)
        if url in first_site:
            a, b = find(first_site[url]), find(domain)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_site[url] = domain
    members = {}
    for d in parent:
        members.setdefault(find(d), []).append(d)
    expected = [(d, min(m), len(m)) for m in members.values() for d in m]
    assert_same_rows(_rows(clusters.domain_url_clusters(findings)), expected)


NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.+-eE ,K\t\xa0x", max_size=8), min_size=1, max_size=20))
def test_coerce_number_matches_a_plain_reading(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_number("t")).collect()]
    for text, value in zip(texts, got):
        stripped = text.strip()
        if NUMBER.fullmatch(stripped):
            expected = float(stripped)
            assert value == expected or (value is None and expected in (float("inf"), float("-inf")))
        else:
            assert value is None


_ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?")
_US = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?")


def _plain_time(text):
    """The accepted time forms read with the standard library."""
    import datetime as dt

    if text is None:
        return None
    s = text.strip()
    m = _ISO.fullmatch(s)
    if m:
        y, mo, d, h, mi, se, fr = m.groups()
    else:
        m = _US.fullmatch(s)
        if not m:
            return None
        mo, d, y, h, mi, se = m.groups()
        fr = None
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                           int((fr or "0").ljust(6, "0")))
    except ValueError:
        return None


_FORMATS = ["%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y",
            "%m/%d/%Y %H:%M", "%m/%d/%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%d-%m-%Y", "%Y/%m/%d"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.datetimes(), st.sampled_from(_FORMATS), st.sampled_from(["", " ", "\t", "\xa0"]),
                          st.text(alphabet="0123456789-/: T.", max_size=3)), min_size=1, max_size=25))
def test_parse_identification_time_matches_a_plain_reading(spark, cases):
    from takedown_lens.functions import parse_identification_time

    texts = []
    for when, fmt, pad, noise in cases:
        text = pad + when.strftime(fmt) + pad
        texts.append(text)
        texts.append(text + noise)
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_identification_time("t")).collect()]
    assert got == [_plain_time(t) for t in texts]
