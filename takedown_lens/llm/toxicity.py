"""Toxicity by nearest labelled examples.

Labelled texts become TF-IDF vectors over all their words but the very common
ones, and over stems that are commoner in toxic texts than chance allows.  These
telling stems hold most of a vector's length; one found at least 1, 2, 4 or 8
times counts as that many terms, since a text may hold any stem once by chance.
An inverted index keeps the largest weight of every common term per block of
examples, so a search skips blocks that cannot reach the nearest examples found
so far; the cosines are exact.  The neighbours vote by nearness, and a monotone
curve fitted on examples, each left out of its own vote, turns votes into
probabilities.  Rows that repeat a text get the same score.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.llm.common import hash_part, read_table, sampled_by_hash

MAX_EXAMPLES = 20_000
MAX_STEMS = 500
STEM_LETTERS = (4, 5, 6)
MIN_CHI_SQUARE = 30.0
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 16
COMMON_FROM = 200
# A word of more examples than this share, and than the floor, is a stop word.
STOP_WORD_SHARE, STOP_WORD_FLOOR = 0.01, 100
TELLING_SHARE = 0.9
# Keeps the vote of an exact copy finite.
CLOSE = 0.05
# Examples whose terms are made distinct together, which bounds the copies made.
AT_ONCE = 500
# The curve is fitted on at most so many examples, evenly spaced in the index.
CURVE_EXAMPLES = 4_000
TOXIC_FROM = 0.3
REPEATS = (1, 2, 4, 8)
# A packed index leaves its task in rows of this size.
PART_BYTES = 1 << 20
FOLDS, HELD_OUT_FOLD = 4, 2

_WORD = re.compile(r"[^\W\d_]+")


def stems(text: str) -> set[str]:
    """Whole words of 4 to 6 letters and the first 4 to 6 letters of longer ones."""
    found = {word[: STEM_LETTERS[-1]] for word in _WORD.findall(text.lower())}
    return {word[:n] for word in found for n in STEM_LETTERS if len(word) >= n}


class StemFinder:
    """Counts of given stems at word starts, in one pass over a text."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for place, term in enumerate(terms):
            self.automaton.add_word(term, (place, len(term)))
        if terms:
            self.automaton.make_automaton()

    def counts(self, text: str | None) -> dict[int, int]:
        found: Counter = Counter()
        if text and len(self.automaton):
            text = text.lower()
            for end, (place, length) in self.automaton.iter(text):
                start = end - length
                if start < 0 or not text[start].isalpha():
                    found[place] += 1
        return found


def monotone_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vote levels and the toxic share at each, pooled so that it never falls."""
    pools: list[list[float]] = []
    for vote in np.unique(votes):
        here = labels[votes == vote]
        pools.append([float(vote), float(here.sum()), float(len(here))])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            vote, toxic, size = pools.pop()
            pools[-1] = [vote, pools[-1][1] + toxic, pools[-1][2] + size]
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def term_key(term: str) -> int:
    return xxhash.xxh3_64_intdigest(term)


class TermReader:
    """The weighted terms of whole texts: every word, and the telling stems."""

    def __init__(self, stems: list[str]):
        self.finder = StemFinder(stems)
        # A stem found at least 1, 2, 4 or 8 times counts as that many terms.  Words
        # hold no digits, so these terms never equal one.
        self.repeats = [[term_key(f"{stem}{least}") for least in REPEATS] for stem in stems]

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
        """Keys, term frequencies (logarithmic), and how many of the first are telling."""
        telling = [
            key for place, count in self.finder.counts(text).items() for key, least in zip(self.repeats[place], REPEATS) if count >= least
        ]
        words = Counter(_WORD.findall((text or "").lower()))
        keys = np.array(telling + [term_key(word) for word in words], np.uint64)
        counts = np.array([1] * len(telling) + list(words.values()), np.float32)
        return keys, 1 + np.log(counts), len(telling)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several stretches of an array, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass
class ExampleIndex:
    """Inverted index over all terms of the examples.

    Postings of a term lie together, ordered by example.  For common terms, the
    index also knows where each block of examples starts and its largest weight.
    """

    stems: list[str]
    ids: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    seen: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    common: np.ndarray
    block_starts: np.ndarray
    block_max: np.ndarray
    without_words: float
    curve: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.zeros(1), np.zeros(1)))

    def vector(self, keys: np.ndarray, frequencies: np.ndarray, telling: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of the terms that the index knows, in a text's unit vector."""
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[places] == keys
        weights = unit_weights(frequencies, np.where(known, self.seen[places], 0), telling, len(self.ids))
        known &= weights > 0
        return places[known], weights[known]

    def nearest(self, places: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the highest cosine, ties to the smaller position.

        Rare terms are summed for all examples.  Common ones only in blocks whose
        largest weights can still lift an example among the nearest.
        """
        blocks = self.block_max.shape[1]
        is_common = self.common[places] >= 0
        rare, lengths = places[~is_common], self.starts[places[~is_common] + 1] - self.starts[places[~is_common]]
        found = spans(self.starts[rare], lengths)
        scores = np.bincount(self.rows[found], self.weights[found] * np.repeat(weights[~is_common], lengths), blocks * BLOCK)
        if 0 <= skip:
            scores[skip] = -2
        terms, values = self.common[places[is_common]], weights[is_common]
        bounds = scores.reshape(blocks, BLOCK).max(1) + values @ self.block_max[terms]
        order, done, step = np.argsort(-bounds, kind="stable"), 0, FIRST_BLOCKS
        kept, best = np.zeros(0, np.int64), np.zeros(0)
        while done < blocks and bounds[order[done]] > 0 and (len(kept) < NEIGHBOURS or bounds[order[done]] >= best[-1] - 1e-6):
            chosen = order[done : done + step]
            starts = self.block_starts[terms][:, chosen].ravel()
            lengths = self.block_starts[terms][:, chosen + 1].ravel() - starts
            found = spans(starts, lengths)
            scores = scores + np.bincount(self.rows[found], self.weights[found] * np.repeat(np.repeat(values, len(chosen)), lengths), len(scores))
            here = (chosen[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            here = here[scores[here] > 0]
            kept, best = np.append(kept, here), np.append(best, scores[here].round(6))
            first = np.lexsort((kept, -best))[:NEIGHBOURS]
            kept, best, done, step = kept[first], best[first], done + step, 2 * step
        return kept, best

    def vote(self, kept: np.ndarray, scores: np.ndarray) -> float:
        """Cosines of the toxic neighbours, weighted by nearness, so that a copy
        outweighs all distant ones.  Missing neighbours vote against."""
        nearness = 1 / (1 - np.minimum(scores, 1) + CLOSE)
        total = nearness.sum() + (NEIGHBOURS - len(kept)) / (1 + CLOSE)
        return round(float((nearness * scores * self.labels[kept]).sum() / total), 3)

    def judge(self, terms: tuple[np.ndarray, np.ndarray, int]) -> tuple[float, list[int]]:
        """Probability of toxicity and the ids of the nearest examples."""
        if not len(terms[0]) or not len(self.ids):
            return self.without_words, []
        kept, scores = self.nearest(*self.vector(*terms))
        return float(np.interp(self.vote(kept, scores), *self.curve)), self.ids[kept].tolist()


def unit_weights(frequencies: np.ndarray, seen: np.ndarray, telling: int, examples: int) -> np.ndarray:
    """TF-IDF weights of length one.  Telling stems, if any, hold a fixed share of
    the squared length, however long the text is.  Words of very many examples
    weigh nothing, unless the text has no other term."""
    weights = frequencies * np.log((1 + examples) / np.maximum(seen, 0.5))
    stop_words = seen > max(STOP_WORD_FLOOR, STOP_WORD_SHARE * examples)
    stop_words[:telling] = False
    if not stop_words.all():
        weights[stop_words] = 0
    for part, share in ((slice(0, telling), TELLING_SHARE), (slice(telling, None), 1 - TELLING_SHARE)):
        if weights[part].any():
            weights[part] *= np.sqrt(share) / np.linalg.norm(weights[part])
    return weights / max(np.linalg.norm(weights), 1e-12)


def build_index(stems: list[str], examples: list[tuple[int, int, tuple[np.ndarray, np.ndarray, int]]]) -> ExampleIndex:
    """Index ``(id, label, terms)`` examples; those with the same telling stems, or
    else the same commonest word, share blocks."""
    bare = [label for _, label, terms in examples if not len(terms[0])]
    held = [x for x in examples if len(x[2][0])]
    keys = np.zeros(0, np.uint64)
    for start in range(0, len(held), AT_ONCE):
        keys = np.unique(np.concatenate([keys, *[x[2][0] for x in held[start : start + AT_ONCE]]]))
    seen = np.zeros(len(keys), np.int32)
    parts = [np.searchsorted(keys, x[2][0]).astype(np.int32) for x in held]
    for part in parts:
        seen[part] += 1
    alike = [(tuple(sorted(p[: x[2][2]].tolist())), int(p[np.argmax(seen[p])]), x[0]) for p, x in zip(parts, held)]
    order = sorted(range(len(held)), key=alike.__getitem__)

    def weighted(i: int) -> tuple[np.ndarray, np.ndarray]:
        weights = unit_weights(held[i][2][1], seen[parts[i]], held[i][2][2], len(held)).astype(np.float32)
        return parts[i][weights > 0], weights[weights > 0]

    # Weights are computed twice, so that postings can be put in place at once.
    posted = np.zeros(len(keys), np.int64)
    for i in order:
        posted[weighted(i)[0]] += 1
    starts = np.append(0, np.cumsum(posted))
    rows, weights, free = np.zeros(starts[-1], np.int32), np.zeros(starts[-1], np.float32), starts[:-1].copy()
    for row, i in enumerate(order):
        terms, values = weighted(i)
        rows[free[terms]], weights[free[terms]] = row, values
        free[terms] += 1
        parts[i] = None
    blocks = -(-len(held) // BLOCK)
    often = np.flatnonzero(posted >= COMMON_FROM)
    common = np.full(len(keys), -1, np.int32)
    common[often] = np.arange(len(often))
    block_starts = np.zeros((len(often), blocks + 1), np.int64)
    block_max = np.zeros((len(often), blocks), np.float32)
    for i, place in enumerate(often.tolist()):
        here = slice(starts[place], starts[place + 1])
        block_starts[i] = starts[place] + np.searchsorted(rows[here], np.arange(blocks + 1) * BLOCK)
        np.maximum.at(block_max[i], rows[here] // BLOCK, weights[here])
    index = ExampleIndex(
        stems, np.array([held[i][0] for i in order], np.int64), np.array([held[i][1] for i in order], np.float64), keys, seen, starts, rows, weights,
        common, block_starts, block_max, (sum(bare) + 0.01) / (len(bare) + 1),
    )
    if held:
        judged = range(0, len(order), -(-len(order) // CURVE_EXAMPLES))
        votes = [index.vote(*index.nearest(*index.vector(*held[order[row]][2]), skip=row)) for row in judged]
        levels, shares = monotone_curve(np.array(votes), index.labels[judged])
        # Nothing but toxic copies around a text means toxic, even if no example has any.
        index.curve = (np.append(levels, 1.0), np.append(shares, 1.0)) if levels[-1] < 1 else (levels, shares)
    return index


def packed(index: ExampleIndex) -> bytes:
    """The index as compressed bytes.  The driver hands them from the task that
    built it to those that search it, and never unpacks them."""
    data = pa.BufferOutputStream()
    with pa.CompressedOutputStream(data, "zstd") as stream:
        pickle.dump(index, stream, pickle.HIGHEST_PROTOCOL)
    return data.getvalue().to_pybytes()


def unpacked(data: bytes) -> ExampleIndex:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        return pickle.load(stream)


def _stem_counts(batches):
    """Per batch: stems with the number of toxic and of other texts having them."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            (toxic if label else other).update(stems(text or ""))
        terms = list(toxic | other)
        yield pa.RecordBatch.from_pydict(
            {"stem": pa.array(terms, pa.string()), "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
             "other": pa.array([other[t] for t in terms], pa.int64())}
        )


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> bytes:
    """Index at most ``most`` labelled whole texts, those whose id hashes
    lowest.  A document labelled more than once is toxic if any label says so;
    missing labels teach nothing.

    One task builds the index and packs it, so the driver never holds the
    examples' terms.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = docs.select("doc_id").distinct().join(marked, "doc_id")
    chosen = spark_rows(sampled_by_hash(chosen, "doc_id", most))
    # At most ``most`` ids and labels, so a broadcast is bounded.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    totals = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic:
        return packed(build_index([], [(row, 0, TermReader([])(None)) for row in range(n_other)]))
    a, b, n = F.col("toxic"), F.col("other"), n_toxic + n_other
    chi = n * (a * (n_other - b) - b * (n_toxic - a)) ** 2 / ((a + b) * (n - a - b + 0.5) * n_toxic * max(n_other, 1))
    stem_rows = (
        texts.select("text", "toxic").mapInArrow(_stem_counts, "stem string, toxic long, other long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(a * n_other > 2 * b * n_toxic)
        .withColumn("chi", chi).where(F.col("chi") >= MIN_CHI_SQUARE)
        .orderBy(F.desc("chi"), "stem").limit(MAX_STEMS)
    )
    terms = sorted(row["stem"] for row in stem_rows.collect())

    @F.arrow_udf("keys binary, frequencies binary, telling int")
    def read(column: pa.Array) -> pa.Array:
        reader = TermReader(terms)
        found = [reader(text.as_py()) for text in column]
        return pa.StructArray.from_arrays(
            [pa.array([f[0].tobytes() for f in found], pa.binary()), pa.array([f[1].tobytes() for f in found], pa.binary()),
             pa.array([f[2] for f in found], pa.int32())],
            ["keys", "frequencies", "telling"],
        )

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The arrays are views of the received batches, not copies.
        examples = (
            (doc_id.as_py(), toxic.as_py(), (np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(frequencies.as_buffer(), np.float32), telling.as_py()))
            for batch in batches for doc_id, toxic, keys, frequencies, telling in zip(*batch.columns)
        )
        data = packed(build_index(terms, sorted(examples, key=lambda x: (x[0], x[1], x[2][0].tobytes()))))
        for start in range(0, len(data), PART_BYTES):
            yield pa.RecordBatch.from_pydict({"part": [data[start : start + PART_BYTES]]})

    rows = texts.where("doc_id IS NOT NULL").select("doc_id", "toxic", read("text").alias("terms")).select("doc_id", "toxic", "terms.*")
    parts = rows.repartition(1).mapInArrow(indexed, "part binary").toArrow()["part"]
    return b"".join(part.as_buffer() for part in parts) or packed(build_index(terms, []))


def spark_rows(bounded: DataFrame) -> DataFrame:
    """A bounded frame held by the driver, so that it is computed once."""
    return bounded.sparkSession.createDataFrame(bounded.collect(), bounded.schema)


def judge(text: str, packed_index: bytes) -> Column:
    """``struct(score, evidence)`` for a text column: the probability of
    toxicity and the ids of the nearest labelled examples.  Null and empty
    texts get the share of toxic examples without words."""

    @F.arrow_udf("score double, evidence array<long>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = unpacked(packed_index)
        reader = TermReader(index.stems)
        for texts in batches:
            found = [index.judge(reader(text.as_py())) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))],
                ["score", "evidence"],
            )

    return judged(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, evidence)`` of every document;
    held-out documents lend no label."""
    held_out = F.coalesce(hash_part("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False))
    index = train(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), judge("text", index).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.evidence"
    )


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
