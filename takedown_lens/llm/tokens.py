"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read once where the query is built and travels with the
function, so executors need no copy.  Texts are encoded as the tiktoken
library encodes ordinary text: special token strings are plain text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takedown_lens.llm.common import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 50_000
ROWS_AT_ONCE = 256

# A single space between two other characters always starts a new match of
# the split pattern, so a text may be cut before it.
_SAFE_CUT = re.compile(r"\S(?= \S)")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def pieces(text: str, size: int = PIECE_CHARS):
    """The text cut into pieces of about ``size`` characters at places where
    the split pattern cuts too.  A stretch without such a place stays whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(codec: tiktoken.Encoding, text: str | None) -> np.ndarray:
    ids = [codec.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text or "")]
    return np.concatenate(ids).astype(np.int32)


def with_tokens(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and whether these decode to the very bytes of
    the text.  A few hundred rows at a time, which bounds the memory of a task."""
    names = [*docs.columns, "token_ids", "decodes_exactly"]
    place = names.index(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, exact = [], []
                for value in part.column(place):
                    ids.append(encode_text(codec, value.as_py()))
                    exact.append(codec.decode_bytes(ids[-1].tolist()) == (value.as_py() or "").encode())
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names)

    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decodes_exactly", T.BooleanType())]
    return docs.mapInArrow(encoded, T.StructType([*docs.schema, *added]))


def encoded_documents(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Per row its ``doc_id``, ``token_ids`` and the ``decoded`` bytes, which are
    raw, since ids may end inside a character.  A null or empty text has none."""
    rows = docs.select("doc_id", text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encode_text(codec, value.as_py()) for value in part.column(1)]
                decoded = pa.array((codec.decode_bytes(found.tolist()) for found in ids), pa.binary())
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), decoded]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    found = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    return rows.mapInArrow(encoded, T.StructType([rows.schema[0], *found]))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document.

    Repeated rows give repeated results; an empty table gives no rows.
    """
    encoded = encoded_documents(docs, read_ranks(rank_file or default_rank_file()))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_digests(read_table(spark, source_dir, "documents"))
