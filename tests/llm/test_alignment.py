"""Alignment against a plain byte-by-byte version that uses the tokenizer
library of the JSON file itself."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from takedown_lens.llm import alignment

# Made-up texts: control strings, raw bytes, runs of spaces, scripts whose
# characters take several tokens, and U+2581, which one side cannot give back.
TEXTS = [
    None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \n\n\t end ",
    "It's 12345 <s> </s> <|endoftext|> [INST]", "ñandú 漢字かな 🙂🙂 Ωμέγα \x00\x07", "under▁score", " " * 500 + "x",
    "a" * 3000, "漢字" * 2000, "word, " * 20_000, "é  nbsp em",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [f"{folder}/{name}" for name in (alignment.BYTE_LEVEL_FILE, alignment.PIECE_FILE)]


def plain_groups(files, texts):
    """Per text the groups as lists of ids of A and B."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    alphabet = alignment.byte_level_alphabet()
    for text in texts:
        left = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = []
        for i in b.encode(text or ""):
            piece = b.id_to_piece(i)
            right.append((i, bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or not b"".join(x for _, x in left) == whole == b"".join(x for _, x in right):
            yield []
            continue
        groups, ends = [], [0, 0]
        while left or right:
            group = [[], []]
            while not group[0] or ends[0] != ends[1]:
                side = 0 if ends[0] <= ends[1] else 1
                i, token = (left, right)[side].pop(0)
                group[side].append(i)
                ends[side] += len(token)
            groups.append(group)
        yield groups


def test_documents_match_the_plain_version(spark, files):
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, PAIRS string")
    aligned = alignment.align(docs, *map(alignment.read_file, files))
    groups = list(plain_groups(files, TEXTS))
    assert [bool(x) for x in groups].count(False) == 3  # null, empty and the lone U+2581
    links = [Counter((a, b) for left, right in text for a in left for b in right) for text in groups]
    held = Counter(pair for text in links for pair in text)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for limit in (alignment.BROADCAST_PAIRS, 0):
        rows = {row["doc_id"]: row for row in alignment.weigh_links(aligned, limit).collect()}
        assert len(rows) == len(TEXTS)
        for i, text in enumerate(groups):
            row = rows[i]
            assert row["n_a"] == sum(len(left) for left, _ in text) and row["n_b"] == sum(len(right) for _, right in text)
            assert row["n_groups"] == len(text) and row["n_links"] == links[i].total()
            assert row["n_best"] == sum(n for pair, n in links[i].items() if held[pair] == most[pair[0]])
            assert row["count_sum"] == sum(n * held[pair] for pair, n in links[i].items())
            written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in text)
            assert row["groups"] == written
    assert alignment.weigh_links(aligned.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_find_the_same_ends(size):
    rng = random.Random(size)
    for _ in range(200):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randrange(40))), np.int64) for _ in range(2))
        in_a, in_b = alignment.common_ends(a, b, size)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        cut_a, cut_b = alignment.diagonal_cuts(a, b, size)
        assert set(np.diff(cut_a + cut_b)[:-1].tolist()) <= {size}
