"""Document fingerprints by I-Match.

A lexicon keeps the words within a band of inverse document frequency.  A
document's distinct lexicon words, sorted by their hashes, are hashed once per randomised
subset of the lexicon; two texts agree on a subset when neither has a word
there that the other lacks.  Subsets come in halving densities, and a
document is hashed at the densities that leave it about one word each, so
texts of any length keep the same sensitivity to edits.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takedown_lens.llm.common import words

MIN_SHARE, MAX_SHARE = 0.001, 0.2
SUBSETS = 16
LEVELS = 3


def _word_texts(batches):
    """Per batch: each word with the number of texts that have it."""
    for batch in batches:
        seen = Counter(word for text in batch.column(0).to_pylist() for word in set(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "texts"])


def lexicon(docs: DataFrame, text: str = "text", low: float = MIN_SHARE, high: float = MAX_SHARE) -> np.ndarray:
    """Sorted 64-bit hashes of the words that occur in at least ``low`` and at most ``high`` of all
    texts, an idf of log(1/high) to log(1/low).

    Counted over every text.  The list is bounded whatever the corpus: at most
    1/``low`` times the mean number of distinct words of a text.
    """
    total = docs.count()
    seen = docs.select(F.col(text).cast("binary")).mapInArrow(_word_texts, "word binary, texts long")
    hashed = seen.select(F.xxhash64("word").alias("hash"), "texts")  # shorter to shuffle than words
    band = hashed.groupBy("hash").agg(F.sum("texts").alias("texts")).where(
        (F.col("texts") >= max(2, low * total)) & (F.col("texts") <= high * total)
    )
    return np.sort(np.array([row["hash"] for row in band.select("hash").collect()], np.int64).view(np.uint64))


def word_hash(word: bytes) -> int:
    """What Spark's ``xxhash64`` gives for the word, unsigned."""
    return xxhash.xxh64_intdigest(word, 42)


class Fingerprinter:
    def __init__(self, lexicon_hashes: np.ndarray):
        self.lexicon = frozenset(lexicon_hashes.tolist())

    def fingerprint(self, text: bytes | None) -> str:
        """Density level and the hashes of its subsets, in hexadecimal.

        A text without lexicon words is hashed over all its words, one
        without words is ``00``.
        """
        found = set(map(word_hash, set(words(text))))
        if not found:
            return "00"
        hashes = np.sort(np.array(list(found & self.lexicon or found), np.uint64))
        # A word belongs to subset s at density 2^-n if its s-th mix ends in n zeros.
        salts = np.arange(1, 2 * SUBSETS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (hashes[:, None] ^ (hashes[:, None] >> np.uint64(29))) * salts >> np.uint64(32)
        first = 1 + int(np.log2(len(hashes)) + 0.5)
        parts = [f"{first:02x}"]
        for level in range(first, first + LEVELS):
            inside = mixed & np.uint64((1 << (level - 1)) - 1) == 0
            for subset in range(SUBSETS):
                kept = hashes[inside[:, subset]]
                parts.append(f"{xxhash.xxh32_intdigest(kept.tobytes()) % 0xFFFF + 1:04x}" if len(kept) else "0000")
        return "".join(parts)


def likeness(one: str, other: str) -> float:
    """Share of equal hashes, 0 to 1, over the subsets of common densities
    that hold a word of either text; equal fingerprints give 1."""
    if one == other:
        return 1.0
    levels = [{int(p[:2], 16) + i: p[2 + i * SUBSETS * 4 :][: SUBSETS * 4] for i in range(LEVELS)} for p in (one, other)]
    equal = held = 0
    for level in levels[0].keys() & levels[1].keys():
        for i in range(0, len(levels[0][level]), 4):
            a, b = levels[0][level][i : i + 4], levels[1][level][i : i + 4]
            held += (a, b) != ("0000", "0000")
            equal += a == b != "0000"
    return equal / held if held else 0.0


def fingerprint(text: str, lexicon_hashes: np.ndarray) -> Column:
    """The I-Match fingerprint of a text column; equal texts have equal ones."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        maker = Fingerprinter(lexicon_hashes)
        return pa.array((maker.fingerprint(text.as_py()) for text in texts), pa.string())

    return prints(F.col(text).cast("binary"))


def fingerprint_likeness(one: str, other: str) -> Column:
    """The likeness of two fingerprint columns."""

    @F.arrow_udf("double")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array((likeness(a.as_py(), b.as_py()) for a, b in zip(ones, others)), pa.float64())

    return compared(one, other)


def compare_edits(texts: DataFrame, lexicon_hashes: np.ndarray) -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` and their likeness, and that of
    ``text`` to ``following``.  Other columns are kept."""
    printed = texts.withColumns({
        "fingerprint": fingerprint("text", lexicon_hashes),
        "edited_fingerprint": fingerprint("edited", lexicon_hashes),
        "following_fingerprint": fingerprint("following", lexicon_hashes),
    })
    return printed.withColumns({
        "near_edited": fingerprint_likeness("fingerprint", "edited_fingerprint"),
        "near_next": fingerprint_likeness("fingerprint", "following_fingerprint"),
    })
