"""Alignment of two tokenizers over the same texts, by merge-path partitioning.

Both tokenizers cut the same bytes, so each token has an end offset.  Where a
token of either side ends at the same byte, both sides are cut into groups: the
smallest stretches that hold whole tokens of both.  Finding the common ends is a
merge of two sorted lists.  Diagonals through that merge, each found by a binary
search, divide it into pieces of equal work whatever the lengths of the texts;
every piece finds its own common ends, and neighbouring pieces are stitched
where a diagonal runs between two equal ends.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from takedown_lens.llm.common import read_table, stored
from takedown_lens.llm.tokens import SPLIT_PATTERN, encode_text

PIECE_ENDS = 1 << 16
# Texts that are aligned together; bounds the memory of a task.
TEXTS_AT_ONCE = 256
# Groups with more links than this are counted by distinct ids before pairing.
LARGE_GROUP = 256
# A pair of ids as one number: the id of A above this many bits, that of B below.
ID_BITS = 20
# The largest table of pair counts that is broadcast, at about 60 bytes a pair.
BROADCAST_PAIRS = 1_000_000

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()),
    T.StructField("n_b", T.LongType()),
    T.StructField("n_groups", T.LongType()),
    T.StructField("n_links", T.LongType()),
    T.StructField("groups", T.StringType()),
    T.StructField("pairs", T.ArrayType(T.LongType())),
    T.StructField("times", T.ArrayType(T.LongType())),
])


def byte_level_alphabet() -> dict[str, int]:
    """The printable characters that stand for single bytes in a byte-level
    vocabulary: bytes with a visible Latin-1 character stand for themselves, the
    others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class Vocabularies:
    """Both encoders with the bytes of every token.

    ``byte_level`` is the JSON file of a byte-level BPE whose ids follow its
    merges, ``pieces`` the model file of a sentence-piece BPE with byte fallback.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        alphabet = byte_level_alphabet()
        entries = json.loads(byte_level)
        special = {entry["content"] for entry in entries["added_tokens"]}
        ranks = {bytes(map(alphabet.get, entry)): i for entry, i in entries["model"]["vocab"].items() if entry not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.b_sizes = np.array([len(token) for token in self.b_bytes], np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for a space and the text; none if the text is null
        or empty, or if either side does not give its very bytes."""
        if text:
            a, b = encode_text(self.a, " " + text), self.b.encode(text, num_threads=1)
            spaced = b" " + text.encode()
            if self.a.decode_bytes(a.tolist()) == spaced == b"".join(map(self.b_bytes.__getitem__, b)):
                return a, np.array(b, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


@lru_cache(maxsize=1)
def vocabularies(byte_level: bytes, pieces: bytes) -> Vocabularies:
    return Vocabularies(byte_level, pieces)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where diagonals after every ``size`` merged ends cross the merge path of
    two ascending lists (of equal ends, the one of ``a`` comes first)."""
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (search := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(low), bool)
        first[search] = a[middle[search]] <= b[diagonal[search] - middle[search] - 1]
        low, high = np.where(search & first, middle + 1, low), np.where(search & ~first, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """For each end of two strictly ascending lists, whether the other has it."""
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    cut_a, cut_b = diagonal_cuts(a, b, size)
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        own_a, own_b = a[a0:a1], b[b0:b1]
        if len(own_a) and len(own_b):
            at = np.searchsorted(own_b, own_a)
            shared = own_b[np.minimum(at, len(own_b) - 1)] == own_a
            in_a[a0:a1] = shared
            in_b[b0 + at[shared]] = True
    i, j = cut_a[1:-1], cut_b[1:-1]
    inside = (i > 0) & (j < len(b))
    i, j = i[inside] - 1, j[inside]
    split = a[i] == b[j]
    in_a[i[split]] = in_b[j[split]] = True
    return in_a, in_b


def count_pairs(a, b, text_of_group, sizes_a, sizes_b) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``text, id of A, id of B`` of all links, packed into one number
    each and ascending, with how many links each stands for."""
    links, first_a, first_b = sizes_a * sizes_b, np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    small = np.flatnonzero(links <= LARGE_GROUP)
    group = np.repeat(small, links[small])
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    pack = lambda text, left, right: (text << 2 * ID_BITS) | (left.astype(np.int64) << ID_BITS) | right
    keys = [pack(text_of_group[group], a[first_a[group] + nth // sizes_b[group]], b[first_b[group] + nth % sizes_b[group]])]
    counts = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(links > LARGE_GROUP):
        left, n_left = np.unique(a[first_a[g] : first_a[g] + sizes_a[g]], return_counts=True)
        right, n_right = np.unique(b[first_b[g] : first_b[g] + sizes_b[g]], return_counts=True)
        keys.append(pack(text_of_group[g], left[:, None], right[None]).ravel())
        counts.append(np.outer(n_left, n_right).ravel())
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


@lru_cache(maxsize=1)
def _written_ids(size: int) -> list[str]:
    """Every id followed by a comma, then by a bar, then by a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def written_groups(a, b, group_a, group_b, sizes_a, sizes_b, texts: np.ndarray) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``texts`` holds how many
    tokens of both sides each text has."""
    size = int(max(a.max(initial=0), b.max(initial=0))) + 1
    table = _written_ids(1 << (size - 1).bit_length())
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    i, j = np.arange(len(a)), np.arange(len(b))
    merged = np.empty(len(a) + len(b), np.int64)
    merged[i + (ends_b - sizes_b)[group_a]] = a + len(table) // 3 * (i + 1 == ends_a[group_a])
    merged[j + ends_a[group_b]] = b + len(table) // 3 * 2 * (j + 1 == ends_b[group_b])
    cuts = np.cumsum(texts)
    return ["".join(map(table.__getitem__, merged[end - n : end].tolist()))[:-1] for n, end in zip(texts, cuts)]


def align_texts(texts: list[str | None], vocabulary: Vocabularies, size: int = PIECE_ENDS) -> dict[str, list]:
    """The columns of ``ALIGNED`` for some texts, which are merged as one list of
    ends so that short and long texts share the pieces evenly."""
    encoded = [vocabulary.encode(text) for text in texts]
    n_a, n_b = np.array([[len(a), len(b)] for a, b in encoded], np.int64).reshape(-1, 2).T
    a, b = (np.concatenate([np.zeros(0, np.int32), *side]) for side in ([x for x, _ in encoded], [x for _, x in encoded]))
    in_a, in_b = common_ends(np.cumsum(vocabulary.a_sizes[a]), np.cumsum(vocabulary.b_sizes[b]), size)
    group_a, group_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    count = int(in_a.sum())
    sizes_a, sizes_b = np.bincount(group_a, minlength=count), np.bincount(group_b, minlength=count)
    text_of_group = np.repeat(np.arange(len(texts)), n_a)[in_a]
    keys, counts = count_pairs(a, b, text_of_group, sizes_a, sizes_b)
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1) << 2 * ID_BITS).astype(np.int32)
    per_text = lambda values: np.bincount(text_of_group, values, len(texts)).astype(np.int64)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": per_text(None), "n_links": per_text(sizes_a * sizes_b),
        "groups": written_groups(a, b, group_a, group_b, sizes_a, sizes_b, n_a + n_b),
        "pairs": pa.ListArray.from_arrays(cuts, keys & ((1 << 2 * ID_BITS) - 1)),
        "times": pa.ListArray.from_arrays(cuts, counts),
    }


def align(docs: DataFrame, byte_level: bytes, pieces: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row its key and alignment: tokens of A and B, groups, links (pairs of
    an A and a B token in one group), the groups written out, and each distinct
    pair of linked ids with its links in the text.

    A text that is null or empty, or that either tokenizer does not give back
    byte for byte, has no tokens.  Repeated rows give repeated results.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabularies(byte_level, pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = align_texts(part.column(1).to_pylist(), vocabulary)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.values())], [key, *found])

    rows = docs.select(F.col(key), F.col(text))
    return rows.mapInArrow(aligned, T.StructType([rows.schema[0], *ALIGNED]))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per pair of linked ids: how many rows hold it linked, and whether no other
    partner of its A id is held by more."""
    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held"))
    most = F.max("held").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return held.select("pair", "held", (F.col("held") == most).alias("best"))


def weigh_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose pair is the commonest of its
    A id, and ``count_sum``, the row counts of the pairs of all its links.

    Counts of up to ``broadcast_pairs`` pairs are sent to every executor; more
    are met in a shuffled join, whose hot pairs adaptive execution splits.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(aligned), "pair-counts")
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    weighed = links.join(counts, links.pairs == counts.pair).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"),
    )
    return aligned.drop("pairs", "times").join(weighed, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def align_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the two tokenizers of ``tokenizer_dir`` (by default that of the
    environment variable ``TOKENIZER_DIR``) cut every document, with a digest of
    its groups and the weight of its links in the whole corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents")
    aligned = align(docs, read_file(f"{folder}/{BYTE_LEVEL_FILE}"), read_file(f"{folder}/{PIECE_FILE}"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    weighed = weigh_links(aligned.withColumn("groups", digest))
    return weighed.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
