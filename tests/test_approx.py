"""Sketch-based figures stay within their stated error of exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from takedown_lens.operators.approx import approx_url_counts_by_property, approx_view_quantiles
from takedown_lens.operators.scorecards import property_scorecard
from takedown_lens.functions import coerce_number
from takedown_lens.sources.ingest import ingest_findings


def test_distinct_estimates_within_two_percent(spark, data_root):
    findings = ingest_findings(spark, str(data_root / "sf0.01"))
    exact = {r.property: r for r in property_scorecard(findings).collect()}
    est = {r.property: r for r in approx_url_counts_by_property(findings).collect()}
    assert set(est) == set(exact)
    for prop, e in est.items():
        x = exact[prop]
        for got, want in ((e.urls_est, x.urls), (e.removed_urls_est, x.removed_urls), (e.domains_est, x.domains)):
            assert abs(got - want) <= 0.02 * max(want, 1)


def test_view_quantiles_within_one_percent_in_rank(spark, data_root):
    findings = ingest_findings(spark, str(data_root / "odd")).where(F.col("sheet") == "Telegram")
    values = {}
    for r in findings.select("fixture", coerce_number("views").alias("v")).where("v IS NOT NULL").collect():
        values.setdefault(r.fixture, []).append(r.v)
    got = {r.fixture: r for r in approx_view_quantiles(findings).collect()}
    assert set(got) == set(values)
    for fixture, vs in values.items():
        r = got[fixture]
        assert r.numeric_rows == len(vs)
        for q, v in ((0.5, r.median_views), (0.9, r.p90_views)):
            assert v in vs
            below = sum(x < v for x in vs) / len(vs)
            at_most = sum(x <= v for x in vs) / len(vs)
            assert below <= q + 0.01 and at_most >= q - 0.01
