"""Prepare a document table for training: screen, de-duplicate, mix, encode.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.llm import language, mixing, simhash, tokens, toxicity
from takedown_lens.llm.common import read_table, stored
from takedown_lens.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that their nearest labelled examples do not show as toxic.  Null
    and empty texts stay."""
    index = toxicity.train(docs, read_table(spark, source_dir, "labels"))
    judged = docs.select(F.struct("*").alias("row"), toxicity.judge("text", index).alias("found"))
    return judged.where(F.col("found.score") < toxicity.TOXIC_FROM).select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the text itself shows clearly.  Texts
    without letters and ambiguous ones go."""
    found = docs.select(F.struct("*").alias("row"), language.predict("text", language.train(docs)).alias("found"))
    return found.where(F.col("found.score") >= language.AMBIGUOUS_BELOW).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the
    smallest id.  Rows that repeat it are dropped too, as are null and empty
    texts but one.

    Fingerprints are stored beside the documents, so each is computed once, and a
    document is found again by its place in that table.
    """
    checkpoint_dir(spark)
    row, place = F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")
    printed = stored(docs.select(row, place, simhash.fingerprint("text").alias("print")), "fingerprints")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("place").alias("place"))
    groups = simhash.clusters(printed.groupBy("print").agg(F.min(order).alias("first")))
    kept = groups.groupBy("cluster").agg(F.min("first").alias("first")).select("first.place")
    return printed.join(kept, "place", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """A sample whose token shares per source, language and topic are evened
    out.  Texts without words weigh nothing and go."""
    return mixing.sample(docs).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the
    very bytes of the text.  Null and empty texts have no tokens."""
    return tokens.with_tokens(docs, tokens.read_ranks(tokens.default_rank_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written
    to the shared checkpoint folder and read back."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
