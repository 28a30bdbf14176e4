"""Language and toxicity on built texts; words and labels are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np

from takedown_lens.llm import imatch, language, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein", "ber"], "cc": ["eau", "oux", "ille", "que"]}


def _text(rng, lang, size=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(size))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "aa", "x"), (901, " 12 !", "aa", "x"), (902, "kato" * 20_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, SCORE string")
    found = {r["doc_id"]: r for r in language.identify(docs).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows[:180])
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert found[900]["score"] == 0 and all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.identify(docs.where("lang is null"))
    assert [r["lang_pred"] for r in nothing.collect()] in (["aa"], ["und"])
    assert language.identify(docs.where("false")).count() == 0


def test_codewords_differ():
    for count in (1, 2, 4, 5, 6, 40):
        codes = language.codewords(count)
        assert len(codes) == count and len({tuple(c) for c in codes.tolist()}) == count


def test_toxic_words_are_found_in_held_out_texts(spark):
    rng = random.Random(2)
    insults = ["zounderel", "zounderly", "grimwit"]
    rows, labels = [], []
    for i in range(600):
        toxic = int(i % 6 == 0)
        text = _text(rng, "aa").split() + toxic * rng.choices(insults, k=3)
        rng.shuffle(text)
        rows.append((i, " ".join(text), "x"))
        labels.append((i, toxic))
    rows += [(900, None, None), (901, "", None), (902, "kato " * 30_000 + "grimwit grimwit grimwit", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, TOXIC string")
    marks = spark.createDataFrame(labels + [(0, 1), (7, None), (5000, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_documents(docs, marks).collect()}
    assert all(found[i]["predicted"] == toxic for i, toxic in labels)
    assert [found[i]["predicted"] for i in (900, 901, 902)] == [0, 0, 1]
    assert set(found[902]["evidence"]) <= {i for i, toxic in labels if toxic}
    assert toxicity.score_documents(docs, marks.where("false")).where("predicted = 1").count() == 0
    assert toxicity.score_documents(docs.where("false"), marks).count() == 0


def test_search_equals_cosines_with_all_examples(monkeypatch):
    """With few and with many terms held to be common, whole texts are compared exactly."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    reader = toxicity.TermReader(["ak", "bl"])
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([5, 100])], k=rng.randint(1, 40))) for _ in range(900)]
    examples = [(i, rng.randint(0, 1), reader(text)) for i, text in enumerate(texts)]
    for common_from in (5, 10_000):
        monkeypatch.setattr(toxicity, "COMMON_FROM", common_from)
        index = toxicity.build_index(["ak", "bl"], examples)

        def dense(terms):
            row = np.zeros(len(index.keys))
            places, weights = index.vector(*terms)
            row[places] = weights
            return row

        table = np.array([dense(examples[i][2]) for i in index.ids])
        for _, _, terms in examples[:60]:
            kept, scores = index.nearest(*index.vector(*terms))
            expected = np.sort(table @ dense(terms))[::-1][: toxicity.NEIGHBOURS]
            assert np.allclose(scores, expected[expected > 0][: len(scores)], atol=1e-5) and len(scores) == (expected > 0).sum()


def test_copies_of_toxic_examples_are_found_without_telling_words(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, "aa" if i % 2 else "bb")) for i in range(400)]
    held_out = [i for i in range(400, 440) if zlib.crc32(str(i).encode()) % 4 == 2]
    learned = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 != 2]
    toxic, clean = learned[:3], learned[3:6]
    rows += [(new, rows[old][1]) for new, old in zip(held_out, toxic + clean)]
    # The same rows once more: repeated documents change no score.
    docs = spark.createDataFrame(rows + rows[400:], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_documents(docs, marks).collect()}
    for new, old in zip(held_out, toxic + clean):
        assert found[new]["evidence"][0] == old and found[new]["predicted"] == int(old in toxic)


def test_the_example_index_is_built_outside_the_driver(spark, monkeypatch):
    def refuse(*_):
        raise MemoryError("an index in the driver")

    rng = random.Random(6)
    rows = [(i, _text(rng, "aa") + " grimwit grimwit" * (i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int")
    # Tasks run in processes of their own, where the class is as it was.
    monkeypatch.setattr(toxicity.ExampleIndex, "__init__", refuse)
    found = toxicity.score_documents(docs, marks).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in found) and len(found) == 300


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([40, 200]))) for _ in range(80)]
    rows = [(i, t, t[: len(t) // 2] + texts[i - 1][: len(t) // 2], texts[i - 1], t) for i, t in enumerate(texts)]
    rows += [(90, None, "", "", ""), (91, "unseen", "unseen", "w1", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, following string, LEXICON string")
    found = imatch.compare_edits(frame, imatch.lexicon(frame)).collect()
    mean = lambda name: np.mean([r[name] for r in found[:80]])
    assert mean("near_edited") > 0.15 > 3 * mean("near_next")
    assert found[80]["near_edited"] == found[81]["near_edited"] == 1 and found[81]["near_next"] == 0
    assert all(0 <= r["near_edited"] <= 1 for r in found)
