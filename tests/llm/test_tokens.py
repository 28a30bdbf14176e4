"""Encoding against the library on whole texts, and exact round trips."""

from __future__ import annotations

import hashlib
import random

from takedown_lens.llm import tokens

TEXTS = [
    None, "", " ", "  \n\n x", "It's they'll don't 123abc  <|endoftext|> ñandú 漢字 🙂🙂   end ",
    "word " * 30_000, "a" * 120_000, " " * 60_000 + "b", "x\n" * 60_000, "a" * 60_000 + " b c" * 30_000,
]


def test_pieces_change_no_token():
    codec = tokens.encoding(tokens.read_ranks(tokens.default_rank_file()))
    rng = random.Random(3)
    mixed = ["".join(rng.choice("ab1 .'\n\t é ") for _ in range(3000)) for _ in range(20)]
    for text in [x or "" for x in TEXTS] + mixed:
        whole = codec.encode_ordinary(text)
        cut = [i for piece in tokens.pieces(text, 40) for i in codec.encode_ordinary(piece)] if len(text) < 5000 else None
        assert cut in (None, whole)
        assert tokens.encode_text(codec, text).tolist() == whole


def test_documents_round_trip(spark):
    docs = spark.createDataFrame(
        [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], None)], "doc_id long, text string, TOKEN_IDS string"
    )
    codec = tokens.encoding(tokens.read_ranks(tokens.default_rank_file()))
    rows = tokens.token_digests(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        ids = codec.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert tokens.token_digests(docs.limit(0)).count() == 0
