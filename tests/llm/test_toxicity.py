import random

from fundlake.llm import toxicity as T

# words made up for the test stand for abuse
BAD = ["vrakk", "zlorp", "gnaffel"]


def rows(rng, n):
    docs, labels = [], []
    for i in range(n):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.choice('aeiou')}{rng.choice('st')}" for _ in range(rng.randrange(20, 90))]
        bad = i % 4 == 0
        for _ in range(len(words) // 12 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        docs.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    return docs, labels


def test_learns_from_labels_and_sees_through_disguise(spark):
    docs, labels = rows(random.Random(3), 600)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = T.learn_toxicity(frame, marks.where(T.learned_from()))
    got = {r.id: r.score for r in T.toxicity_scores(frame, model).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, y in labels) >= 0.98 * len(labels)
    plain, hidden = "some words vrakk here and there", "some words VRАKK here and there"
    automaton = T.automaton_of(model)
    assert T.score(model, automaton, plain) == T.score(model, automaton, hidden) == T.score(model, automaton, plain.replace("a", "4")) > 0.5
    assert {r.doc_id for r in T.drop_toxic(frame, model).collect()} == {i for i, s in got.items() if s < 0.5}


def test_exceptions_length_and_odd_texts(spark):
    model = T.ToxicityModel({"vrak": 5.0}, (-2.0, 1.0, 1.0), ("vrakk bridge",))
    automaton = T.automaton_of(model)
    clean = T.score(model, automaton, "")
    assert T.score(model, automaton, "over the Vrakk  Bridge, home") == clean == T.score(model, automaton, None)
    assert clean < T.score(model, automaton, "vrakk " + "word " * 400) < T.score(model, automaton, "vrakk word")
    assert T.score(model, automaton, "unvrakk") == clean
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [r.score for r in T.toxicity_scores(docs, model).collect()] == [clean, clean]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = T.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.weights == {} and T.toxicity_scores(docs, model).first().score < 0.5


def test_learns_short_and_rare_words(spark):
    rng = random.Random(5)
    docs, labels = rows(rng, 1600)
    # made up for the test: a word of two letters, and one in a hundredth of the toxic documents
    for k, word in enumerate(["zx"] * 60 + ["quimbost"] * 9):
        docs.append((5000 + k, f"{docs[4 * k + 1][1]} {word} {word}"))
        labels.append((5000 + k, 1))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = T.learn_toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    automaton = T.automaton_of(model)
    clean = T.score(model, automaton, "some words here")
    assert T.score(model, automaton, "some zx here") > clean < T.score(model, automaton, "some quimbost here")
    assert T.score(model, automaton, "some zxa here") == clean
    assert T._evidence(automaton, "zx zx")[1] > T._evidence(automaton, "zx")[1]


def test_learns_harmless_phrases(spark):
    docs, labels = rows(random.Random(6), 1200)
    # made up for the test: the abusive word is also part of a harmless name of two words
    for k in range(40):
        docs.append((5000 + k, f"{docs[4 * k + 1][1]} over vrakk bridge {docs[4 * k + 2][1]}"))
        labels.append((5000 + k, 0))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = T.learn_toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    automaton = T.automaton_of(model)
    assert "vrakk bridge" in model.exceptions
    clean = T.score(model, automaton, "some words here and there")
    assert T.score(model, automaton, "some words vrakk bridge and there") == clean < T.score(model, automaton, "some words vrakk and there")
