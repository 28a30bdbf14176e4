"""Clusters of sites linked by shared infringing urls.

Two sites are linked when some url has rows on both; a cluster is a
connected component of that graph, named by its smallest site.  The graph
is first reduced to site level without emitting all pairs within a url:
each site of a url is linked to that url's smallest site (a star per url).
Components are then found on the site-level graph by star steps, whose
number grows with the logarithm of the longest chain of sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.operators.components import connected_components
from takedown_lens.operators.filters import FindingsFilter
from takedown_lens.sources.ingest_sql import with_findings
from takedown_lens.schema import UNKNOWN
from takedown_lens.session import checkpoint_dir

def site_links(findings: DataFrame) -> DataFrame:
    """Distinct ``(domain, hub)`` links: each site of a url with that url's
    smallest site.  Every site is linked to itself at least once."""
    checkpoint_dir(findings.sparkSession)
    pairs = (
        findings.where((F.col("domain") != UNKNOWN) & (F.col("url") != UNKNOWN))
        .select("url", "domain")
        .distinct()
    )
    hubs = pairs.groupBy("url").agg(F.min("domain").alias("hub"))
    return pairs.join(hubs, "url").select("domain", "hub").distinct().checkpoint()


def domain_url_clusters(findings: DataFrame) -> DataFrame:
    """Per site: its cluster (smallest site of its component) and the
    cluster's size.  A site sharing no url is its own cluster of size 1."""
    links = site_links(findings)
    linked = connected_components(links, "domain", "hub").withColumnRenamed("node", "domain")
    clusters = (
        links.select("domain").distinct().join(linked, "domain", "left")
        .select("domain", F.coalesce("component", "domain").alias("cluster"))
    )
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster").select("domain", "cluster", "cluster_size")


def domain_url_clusters_job(spark: SparkSession, source_dir: str, flt: FindingsFilter | None = None) -> DataFrame:
    from takedown_lens.sources.ingest import load_findings

    return domain_url_clusters(load_findings(spark, source_dir, flt))


# What the job above returns, stated as DuckDB SQL over the raw tables: the
# transitive closure of the site graph by a recursive query.
DOMAIN_URL_CLUSTERS_SQL = with_findings(
    "SELECT src AS domain, min(dst) AS cluster, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src",
    ("pairs", "SELECT DISTINCT url, domain FROM findings WHERE domain <> 'Unknown' AND url <> 'Unknown'"),
    ("hubs", "SELECT url, min(domain) AS hub FROM pairs GROUP BY url"),
    ("edges", "SELECT p.domain AS src, h.hub AS dst FROM pairs p JOIN hubs h ON p.url = h.url "
              "UNION SELECT h.hub, p.domain FROM pairs p JOIN hubs h ON p.url = h.url"),
).replace("WITH ", "WITH RECURSIVE ", 1).replace(
    " SELECT src AS domain",
    ", reach(src, dst) AS (SELECT src, dst FROM edges UNION "
    "SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src) SELECT src AS domain",
    1,
)
