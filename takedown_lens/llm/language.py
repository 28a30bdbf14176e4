"""Language identification with error-correcting output codes.

Every language gets a codeword of plus and minus ones.  One binary
classifier per bit weighs hashed byte 3-grams: it adds up how much likelier
each is in the languages with a plus than in those with a minus.  The losses
of all bits, weighted by how well each bit tells its two sides apart, are
summed per codeword; the smallest wins, and a close runner-up marks the text
as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takedown_lens.llm.common import hash_part, read_table

GRAM_BITS = 16
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
FOLDS, HELD_OUT_FOLD = 4, 2


def gram_ids(text: bytes) -> np.ndarray:
    """Hashed ids of all byte 3-grams, A-Z lower-cased, with a space at each end."""
    codes = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - GRAM_BITS)


def codewords(count: int) -> np.ndarray:
    """A row of plus and minus ones per language.

    Up to five languages get every way of splitting them in two; more get
    the best separated of several random codes.
    """
    if count <= 5:
        splits = [s for s in product((1, -1), repeat=count) if s[0] == 1 and -1 in s]
        return np.array(splits, np.float32).reshape(-1, count).T
    bits, rng = int(10 * np.log2(count)) + 1, np.random.default_rng(0)
    codes = [rng.choice(np.array([1, -1], np.float32), (count, bits)) for _ in range(50)]
    agree = lambda code: (code @ code.T - 2 * bits * np.eye(count)).max() + bits * (abs(code.sum(0)) == count).any()
    return min(codes, key=agree)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    bit_weights: np.ndarray
    gram_weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """The nearest language and its share of the evidence, 0 to 1."""
        # Each byte lies in three grams, so their evidence counts a third.
        margins = self.gram_weights[gram_ids(text)].sum(axis=0, dtype=np.float64) / 3
        losses = np.logaddexp(0, -self.codes * margins) @ self.bit_weights
        shares = np.exp(losses.min() - losses)
        best = int(np.argmin(losses))
        return self.languages[best], float(shares[best] / shares.sum())


def _count_grams(group: pa.Table) -> pa.Table:
    counts = np.zeros(1 << GRAM_BITS, np.float32)
    for text in group["text"]:
        ids = gram_ids(text.as_py())
        counts += np.bincount(ids, minlength=len(counts)) / len(ids)
    return pa.table({"lang": group["lang"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})


def train(examples: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of at most ``most`` whole texts per
    language, those whose ``doc_id`` hashes lowest.  Rows lacking a text or a
    language teach nothing; None if no row has both.

    Only about twice as many texts as wanted leave their partition.
    """
    labelled = examples.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg((2 * most / F.count(F.lit(1))).alias("share"))
    draw = F.shiftrightunsigned("order", 11) / float(1 << 53)
    sample = (
        labelled.select("lang", F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id").alias("order"))
        .join(F.broadcast(sizes), "lang").where(draw < F.col("share"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(draw, "text")))
        .where(F.col("place") <= most)
        .select("lang", "text")
    )
    rows = sorted(sample.groupBy("lang").applyInArrow(_count_grams, "lang string, counts binary").collect())
    if not rows:
        return None
    counts = np.array([np.frombuffer(row["counts"], np.float32) for row in rows]) + 1e-6
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(rows))
    plus, minus = ((codes == side).astype(np.float32) for side in (1, -1))
    sides = [(side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None] for side in (plus, minus)]
    gram_weights = np.log(sides[0] / sides[1]) if codes.size else np.zeros((0, counts.shape[1]))
    apart = ((sides[0] - sides[1]) * gram_weights).sum(axis=1) if codes.size else np.zeros(0)
    return LanguageModel(
        [row["lang"] for row in rows], codes, apart / max(apart.mean(), 1e-9) if apart.size else apart,
        np.ascontiguousarray(gram_weights.T, dtype=np.float32),
    )


def predict(text: str, model: LanguageModel | None) -> Column:
    """``struct(lang, score)`` for a text column.

    A null text, or one without a letter, is ``und`` with score 0; so is
    every text if nothing was learned.
    """

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) if model and text.is_valid else (UNDETERMINED, 0.0) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary"))
    return nearest(lettered)


def identify(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, ambiguous)`` of every document.

    Learns from the documents that are not held out.
    """
    held_out = F.coalesce(hash_part("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        (F.col("found.score") < AMBIGUOUS_BELOW).alias("ambiguous"),
    )


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return identify(read_table(spark, source_dir, "documents"))
