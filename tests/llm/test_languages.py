"""Languages told by word pieces; the languages' words are made up for the test."""

import math
import random

import numpy as np

from fundlake.llm import languages as L

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"], "cc": ["é", "oi", "eux", "ment"]}


def text(rng, language, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 5))) for _ in range(n))


def test_word_probability_sums_all_segmentations():
    vocabulary = L.vocabulary(L.default_vocabulary())
    logs = np.log(np.random.default_rng(1).dirichlet(np.ones(vocabulary.size), 2).T)
    numbers = {piece[0]: piece[1] >> 16 for piece in vocabulary.automaton.items()}

    def summed(word, language):
        """Probability of a word, by listing the pieces it may begin with."""
        if not word:
            return 1.0
        starts = {n: numbers[word[:n]] for n in range(1, len(word) + 1) if word[:n] in numbers}
        starts.setdefault(1, vocabulary.unknown)
        return sum(math.exp(logs[piece, language]) * summed(word[n:], language) for n, piece in starts.items())

    words = ["the", "ouverture", "x", "straße", "", "日𐍈本", "aaaaaaa", "ǂǂ"]
    lattice = vocabulary.lattice(words)
    forward, backward = lattice.forward(logs), lattice.backward(logs)
    for i, word in enumerate(words):
        for language in range(2):
            want = math.log(summed("▁" + word, language))
            assert math.isclose(forward[lattice.last[i], language], want, rel_tol=1e-9)
            assert math.isclose(backward[lattice.first[i], language], want, rel_tol=1e-9)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, language), language, "x") for i, language in enumerate(rng.choices(list(SYLLABLES), k=400))]
    odd = [(1000, None, "aa", None), (1001, "", "aa", None), (1002, " 12 #! ́", None, None), (None, "KALO, mitu! 77", None, None), (1004, "kalo" * 30_000, None, None), (1005, None, None, None)]
    docs = spark.createDataFrame(rows + rows[:3] + odd, "doc_id long, text string, lang string, language string").repartition(4)
    model = L.learn_languages(docs.where("doc_id % 3 != 1"), per_language=60)
    got = {r.id: r for r in L.tell_languages(docs, model).collect()}
    assert model.languages == list(SYLLABLES) and len(got) == len(rows) + len(odd)
    assert all(got[i].language == language for i, _, language, _ in rows)
    assert [(got[i].language, got[i].score) for i in (1000, 1001, 1002, 1005)] == [("und", 0.0)] * 4
    assert got[None].language == got[1004].language == "aa" and 0 < got[None].score <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = L.learn_languages(docs)
    assert model.languages == []
    assert {(r.id, r.language, r.score) for r in L.tell_languages(docs, model).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert L.tell_languages(docs.limit(0), model).collect() == []
