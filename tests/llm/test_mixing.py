import math
import random
from collections import Counter, defaultdict

import pytest

from fundlake.llm import mixing
from tests.llm.helpers import DOC_SCHEMA, prose

TOKENS = {"a": 60_000, "b": 9_000, "c": 1_000, None: 400, "empty": 0}


def weights(spark, **how):
    frame = spark.createDataFrame(list(TOKENS.items()), "source string, tokens long")
    return {r.source: r for r in mixing.source_weights(frame, **how).collect()}


def test_meets_entropy(spark):
    got = weights(spark, entropy=1.0)
    assert -sum(r.weight * math.log(r.weight) for r in got.values() if r.weight) == pytest.approx(1.0, abs=1e-6)
    e = got["a"].exponent
    powers = {s: (t / sum(TOKENS.values())) ** e for s, t in TOKENS.items() if t}
    assert all(got[s].weight == pytest.approx(p / sum(powers.values())) for s, p in powers.items())


def test_meets_repeats_and_budget(spark):
    got = weights(spark, max_repeats=4)
    assert got["a"].repeats == pytest.approx(1) and got[None].repeats == pytest.approx(4) and got["empty"].repeats == 1
    got = weights(spark, max_repeats=3, budget=50_000)
    assert sum(r.repeats * r.tokens for r in got.values()) == pytest.approx(50_000)
    assert max(r.repeats for r in got.values() if r.tokens) == pytest.approx(3)


def test_documents_are_taken_as_often_as_planned(spark):
    rng = random.Random(2)
    sources = {"big": 300, "small": 90, None: 40}
    rows = [(i, prose(rng, rng.randrange(1, 60)), "en", s, 0) for i, s in enumerate(x for x, n in sources.items() for _ in range(n))]
    tokens, of = {r[0]: len(r[1].split()) for r in rows}, {r[0]: r[3] for r in rows}
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    taken = [(r.doc_id, r.epoch) for r in mixing.mix_sources(docs, max_repeats=2.5).collect()]
    assert len(set(taken)) == len(taken)
    all_tokens = defaultdict(int)
    for i, n in tokens.items():
        all_tokens[of[i]] += n
    plan = {r.source: r.repeats for r in mixing.source_weights(spark.createDataFrame(list(all_tokens.items()), "source string, tokens long"), max_repeats=2.5).collect()}
    got = Counter()
    for i, _ in taken:
        got[of[i]] += tokens[i]
    for s, r in plan.items():
        assert 0 <= got[s] - r * all_tokens[s] + 1e-6 < 60
    assert {i for i, _ in taken} == set(tokens)


def test_odd_rows(spark):
    rows = [(None, "a b", "en", "x", 1), (None, None, "en", None, 1), (3, "", None, "y", 1), (3, "", None, "y", 1)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA).withColumnRenamed("lang", "epoch")
    assert sorted(str(r.source) for r in mixing.mix_sources(docs, entropy=0.5).collect()) == ["None", "x", "y", "y"]
    assert mixing.mix_sources(spark.createDataFrame([], DOC_SCHEMA), max_repeats=2).count() == 0
