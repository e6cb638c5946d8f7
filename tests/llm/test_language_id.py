"""Held-out accuracy, and the forward sum against an enumeration of all segmentations."""

import math
from functools import lru_cache

import numpy as np
import pytest

from building_analytics.llm import jobs, language_id

from .rows import documents, odd_texts


@pytest.fixture(scope="module")
def model(spark, sf01):
    return jobs.learn_languages(spark.read.parquet(f"{sf01}/documents.parquet"))


def test_held_out_accuracy(spark, sf01):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = [r for r in jobs.languages(spark, sf01).collect() if r["held_out"]]
    assert len(rows) > 100
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) / len(rows) > 0.97


def test_sum_over_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "▁", "▁a"]
    hashes = language_id._piece_hashes(pieces)
    order = np.argsort(hashes)
    chance = np.array([[0.2], [0.1], [0.15], [0.05], [0.2], [0.1], [0.2]])
    known = language_id.LanguageModel(["one"], hashes[order], 3, chance[order])
    by_piece = dict(zip(pieces, chance[:, 0]))

    @lru_cache(None)
    def total(word):
        if not word:
            return 1.0
        unknown = language_id.UNKNOWN * total(word[1:])
        return unknown + sum(by_piece[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in by_piece)

    words = ["abab", "b", "aXba", "Ab1ba", "!!", "aba" * 60]
    scores = language_id.word_scores(words, known)
    runs = [["▁abab"], ["▁b"], ["▁axba"], ["▁ab", "▁ba"], [], ["▁" + "aba" * 60]]
    assert np.allclose(scores[:, 0], [sum(math.log(total(r)) for r in own) for own in runs])
    assert scores[:, 1].tolist() == [1, 1, 1, 2, 0, 1]
    assert scores[:, 2].tolist() == [5, 2, 5, 6, 0, 181]


def test_odd_texts_and_clashing_columns(spark, model):
    texts = [*odd_texts(), "12 !! 34", "é" * 100_000]
    docs = documents(spark, texts, extra=("id", "score"))
    got = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")), text
        assert 0 <= got[i]["score"] <= 1
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns
    kept = {r["doc_id"] for r in kept.collect()}
    assert kept < {i for i, r in got.items() if r["lang_pred"] != "und"}
    assert {i for i, t in enumerate(odd_texts()) if t and "house" in t} <= kept


def test_texts_in_unknown_languages_go(spark, sf01, model):
    # The last one is junk made up for the test.
    strange = ["Дом у реки был тихим, и лампа всё ещё горела в окне.", "河边的房子很安静，窗前的灯还亮着。" * 40, "xkqj zzvw qpqx wkjh vbnq zxcv qwrt"]
    known = ["The house was quiet.", "Das Haus war still.", "Para los que no están con una de las casas.", "La maison était calme.", "taxi", "x"]
    docs = documents(spark, strange + known, extra=("lang",))
    kept = language_id.keep_identified(docs, model, lang_col="lang").orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == known and [r["lang"] for r in kept[:4]] == ["en", "de", "es", "fr"]
    corpus = spark.read.parquet(f"{sf01}/documents.parquet").filter(r"text rlike '\\p{L}'")
    assert language_id.keep_identified(corpus, model).count() == corpus.count()


def test_short_texts_that_fit_several_languages_stay(spark, tokenizer_dir):
    rows = [(lang, f"{word} taxi") for lang, word in zip("abcd", ("house", "maison", "casa", "haus")) for _ in range(5)]
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"), f"{tokenizer_dir}/piece_bpe_32k.model")
    docs = documents(spark, ["taxi", "12"])
    (found,) = language_id.identify(docs.filter("doc_id = 0"), model).collect()
    assert found["lang_pred"] != "und" and found["score"] < 0.5
    assert [r["text"] for r in language_id.keep_identified(docs, model).collect()] == ["taxi"]


def test_nothing_to_learn(spark, tokenizer_dir):
    none = documents(spark, [], extra=("lang",))
    model = language_id.train(none, f"{tokenizer_dir}/piece_bpe_32k.model")
    assert model.languages == [] and language_id.identify(none, model).count() == 0
    docs = documents(spark, ["some words", "12"])
    assert [r["lang_pred"] for r in language_id.identify(docs, model).collect()] == ["und", "und"]
    assert [r["text"] for r in language_id.keep_identified(docs, model).collect()] == ["some words"]
