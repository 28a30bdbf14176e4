"""Mixing documents to target weights by iterative proportional fitting.

Tokens are summed per combination of source, language and topic.  Raking
scales these sums to the target share of every source, language and topic in
turn until all targets hold together.  A document's chance to be sampled is
in proportion to how far its combination was scaled, so the sample's expected
token shares are the targets.  The sample holds a fixed share of all tokens;
combinations that are too small for what it wants of them are taken whole.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.llm.common import read_table, stored, words
from takedown_lens.llm.imatch import _word_texts
from takedown_lens.session import checkpoint_dir

TOPICS = 8
TOPIC_SHARE = 0.05
LOCAL_CELLS = 100_000
TEMPER = 0.7
SAMPLED_SHARE = 0.25
TOLERANCE = 1e-9
MOST_SWEEPS = 1000
MARGINS = ("source", "lang", "topic")


def topic_words(docs: DataFrame) -> list[tuple[bytes, int]]:
    """The words that name topics, with the number of texts that have them:
    the commonest of those in at most one text in twenty."""
    seen = docs.select(F.col("text").cast("binary")).mapInArrow(_word_texts, "word binary, texts long")
    common = seen.groupBy("word").agg(F.sum("texts").alias("texts")).where(F.col("texts") <= max(1, TOPIC_SHARE * docs.count()))
    return [(bytes(r["word"]), r["texts"]) for r in common.orderBy(F.desc("texts"), "word").limit(TOPICS).collect()]


def profile(text: str, topics: list[tuple[bytes, int]]) -> Column:
    """``struct(tokens, topic)`` of a text column: its number of words, and
    the topic word it uses most for how common that word is; empty if none."""

    @F.arrow_udf("tokens long, topic string")
    def profiled(texts: pa.Array) -> pa.Array:
        sizes, names, named = [], [], frozenset(word for word, _ in topics)
        for text in texts:
            found = words(text.as_py())
            times = Counter(filter(named.__contains__, found))
            uses = [(times[word] / common, word) for word, common in topics]
            most, word = max(uses, default=(0, b""))
            sizes.append(len(found))
            names.append(word.decode(errors="replace") if most else "")
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(names, pa.string())], ["tokens", "topic"])

    # Else the planner repeats it for each field that is read.
    return profiled.asNondeterministic()(F.col(text).cast("binary"))


def rake(sums: np.ndarray, codes: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Scale positive ``sums`` so that for each column of ``codes`` the sums
    per code have the target shares.

    Stops when a sweep changes no margin by more than a billionth; targets
    that contradict each other are met as nearly as the last sweep left them.
    """
    fitted = sums / sums.sum()
    for _ in range(MOST_SWEEPS):
        largest = 0.0
        for column, target in enumerate(targets):
            share = np.bincount(codes[:, column], fitted, len(target))
            factor = np.divide(target, share, out=np.ones_like(share), where=share > 0)
            fitted = fitted * factor[codes[:, column]]
            largest = max(largest, abs(share - target).max())
        if largest < TOLERANCE:
            break
    return fitted


def tempered(shares: np.ndarray, power: float = TEMPER) -> np.ndarray:
    """Shares evened out by a power below 1, which favours small values."""
    raised = shares**power
    return raised / raised.sum()


def _margin_targets(cells: DataFrame, name: str, given: dict[str, float] | None) -> DataFrame:
    """``(name, target)``: the wanted share of each value of a column."""
    if given:
        named = cells.sparkSession.createDataFrame([(v, float(t)) for v, t in given.items()], f"{name} string, target double")
        wanted = cells.select(name).distinct().join(named, name, "left").fillna(0.0, ["target"])
    else:
        wanted = cells.groupBy(name).agg((F.sum("tokens") ** TEMPER).alias("target"))
    return wanted.crossJoin(wanted.agg(F.sum("target").alias("all"))).select(name, (F.col("target") / F.col("all")).alias("target"))


def rake_table(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``cells`` with ``fitted``, scaled like ``rake`` does, for any number of
    combinations: a sweep sums each margin and joins its factors back."""
    wanted = {name: _margin_targets(cells, name, targets.get(name)).checkpoint() for name in MARGINS}
    total = cells.agg(F.sum("tokens")).first()[0]
    fitted = cells.withColumn("fitted", F.col("tokens") / F.lit(float(total)))
    for _ in range(MOST_SWEEPS):
        fitted = fitted.withColumn("change", F.lit(0.0))
        for name in MARGINS:
            shares = fitted.groupBy(name).agg(F.sum("fitted").alias("share")).join(wanted[name], name)
            factors = shares.select(
                name, F.when(F.col("share") > 0, F.col("target") / F.col("share")).otherwise(1.0).alias("factor"),
                F.abs(F.col("share") - F.col("target")).alias("off"),
            )
            fitted = fitted.join(factors, name).select(
                *MARGINS, "tokens", (F.col("fitted") * F.col("factor")).alias("fitted"), F.greatest("change", "off").alias("change")
            )
        fitted = fitted.checkpoint()
        if fitted.agg(F.max("change")).first()[0] < TOLERANCE:
            break
    return fitted.drop("change")


def rake_cells(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``rake_table`` for a table small enough to be raked in memory."""
    rows = cells.select(*MARGINS, "tokens").collect()
    sums = np.array([row["tokens"] for row in rows], np.float64)
    codes, wanted = [], []
    for column, name in enumerate(MARGINS):
        values, code = np.unique([row[column] for row in rows], return_inverse=True)
        given = targets.get(name)
        target = np.array([given.get(v, 0.0) for v in values]) if given else tempered(np.bincount(code, sums) / sums.sum())
        codes.append(code)
        wanted.append(target / target.sum())
    fitted = rake(sums, np.stack(codes, axis=1), wanted)
    return cells.sparkSession.createDataFrame(
        [(*row, share) for row, share in zip(rows, fitted.tolist())], f"{', '.join(f'{n} string' for n in MARGINS)}, tokens long, fitted double"
    )


def sampling_rates(
    profiles: DataFrame, targets: dict[str, dict[str, float]] | None = None, share: float = SAMPLED_SHARE
) -> DataFrame:
    """``(source, lang, topic, rate)`` with the sampling rate of each
    combination, which together sample ``share`` of all tokens.  Those with
    fewer tokens than wanted have rate 1 and fall short by what they lack.

    ``targets`` gives the wanted token share per value of a column; columns
    without an entry get their own shares evened out.  Every value has its own
    target, however many there are.
    """
    cells = profiles.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").checkpoint()
    size = cells.count()
    if not size:
        return cells.select(*MARGINS, F.lit(1.0).alias("rate"))
    fitted = rake_cells(cells, targets or {}) if size <= LOCAL_CELLS else rake_table(cells, targets or {})
    # Combinations that the scale would sample more than whole are taken whole
    # and the others scaled up for them, until no more of them are whole.
    wanted = share * fitted.agg(F.sum("tokens")).first()[0]
    scale, whole = wanted, -1
    while True:
        full = F.col("fitted") * F.lit(scale) >= F.col("tokens")
        count, taken, rest = fitted.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("tokens"))), F.lit(0)), F.sum(F.when(~full, F.col("fitted")))
        ).first()
        if count == whole or not rest:
            break
        scale, whole = max(scale, (wanted - taken) / rest), count
    return fitted.select(*MARGINS, F.least(F.lit(1.0), F.col("fitted") * F.lit(scale) / F.col("tokens")).alias("rate"))


def sample(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, share: float = SAMPLED_SHARE) -> DataFrame:
    """``(row, tokens, topic, rate)`` of the sampled documents, ``row`` being
    the whole input row; they hold ``share`` of all tokens, by default a quarter.

    The draw depends on id and text only, so it is the same on every run.  A
    missing source or language counts as an empty one; texts without words
    weigh nothing and are left out.
    """
    checkpoint_dir(docs.sparkSession)
    topics = topic_words(docs)
    value = lambda name: F.coalesce(name, F.lit("")).alias(name)
    profiled = docs.select(F.struct("*").alias("row"), profile("text", topics).alias("p"), value("source"), value("lang")).select(
        "row", "source", "lang", "p.tokens", "p.topic"
    )
    # Stored, so that the planner sees how small they are and sends them to the
    # documents, which a common source would otherwise gather in one task.
    rates = stored(sampling_rates(profiled.select(*MARGINS, "tokens"), targets, share), "rates")
    draw = F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text", F.lit("mix")), 11) / float(1 << 53)
    return profiled.where("tokens > 0").join(rates, list(MARGINS)).where(draw < F.col("rate")).select("row", "tokens", "topic", "rate")


def mixed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sampled documents with their size, topic and sampling rate."""
    return sample(read_table(spark, source_dir, "documents")).select(
        "row.doc_id", "row.source", "row.lang", "topic", "tokens", "rate"
    )
