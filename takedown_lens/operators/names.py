"""One preferred name for all spellings of a property, fixture or site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.functions import normalise_text, strip_text
from takedown_lens.functions import duckdb_sql as q
from takedown_lens.session import default_output_dir
from takedown_lens.sources.ingest import stored_findings
from takedown_lens.sources.ingest_sql import with_findings
from takedown_lens.sources.versioned import write_versioned

NAMED_FIELDS = ("property", "fixture", "domain")


def name_dictionary(findings: DataFrame) -> DataFrame:
    """Per ``field`` and ``spelling``: its ``findings`` and preferred ``name``.

    Spellings that are equal once stripped and lower-cased share a name: the
    stripped text with most findings, on ties the smallest by code point.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("spelling")) for name in NAMED_FIELDS])
    counts = findings.select(F.explode(fields).alias("named")).groupBy("named.field", "named.spelling").agg(F.count(F.lit(1)).alias("findings"))
    texts = counts.withColumn("text", strip_text("spelling")).withColumn("key", normalise_text("spelling"))
    per_text = texts.withColumn("votes", F.sum("findings").over(Window.partitionBy("field", "key", "text")))
    best = F.min_by("text", F.struct(-F.col("votes"), F.col("text"))).over(Window.partitionBy("field", "key"))
    return per_text.select("field", "spelling", "findings", best.alias("name"))


def with_preferred_names(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``findings`` with property, fixture and domain replaced by their names.

    Only spellings that change are looked up.  The planner broadcasts them while
    they are small; a shuffled join splits the rows of a common spelling.
    """
    changed = dictionary.where(F.col("spelling") != F.col("name"))
    for field in NAMED_FIELDS:
        names = changed.where(F.col("field") == field).select(F.col("spelling").alias(field), F.col("name").alias("preferred"))
        findings = findings.join(names, field, "left").withColumn(field, F.coalesce("preferred", field)).drop("preferred")
    return findings


def name_dictionary_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the dictionary and the renamed findings, partitioned by sheet, as new
    current versions of ``output_dir``, and return the dictionary."""
    base = (output_dir or default_output_dir(spark, source_dir, "names")).rstrip("/")
    findings = stored_findings(spark, source_dir)
    # Read back, so that the planner knows how large it is.
    dictionary = spark.read.parquet(write_versioned(name_dictionary(findings), f"{base}/dictionary"))
    renamed = with_preferred_names(findings, dictionary).select(*findings.columns)
    write_versioned(renamed, f"{base}/findings", partition_by=["sheet"])
    return dictionary


# What the job returns, as DuckDB SQL over the raw tables.
NAME_DICTIONARY_SQL = with_findings(
    f"SELECT s.field, s.spelling, s.findings, t.name FROM spellings s JOIN (SELECT field, lower(text) AS key, "
    f"first(text ORDER BY votes DESC, encode(text)) AS name FROM (SELECT field, {q.strip_text('spelling')} AS text, "
    f"sum(findings) AS votes FROM spellings GROUP BY ALL) GROUP BY ALL) t "
    f"ON s.field = t.field AND {q.normalise_text('s.spelling')} = t.key",
    ("spellings", " UNION ALL ".join(
        f"SELECT '{name}' AS field, {name} AS spelling, count(*) AS findings FROM findings GROUP BY ALL" for name in NAMED_FIELDS
    )),
)
