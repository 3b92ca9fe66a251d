import random

import pytest
import xxhash

from fundlake.llm import simhash
from tests.llm.helpers import DOC_SCHEMA, corpus, prose, words_of


def fingerprint(text, k=4):
    ws = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
    runs = [" ".join(ws[i : i + k]) for i in range(max(1, len(ws) - k + 1))] if ws else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def components(prints, limit):
    """Smallest id of each group, by comparing all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= limit and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_equals_brute_force(spark):
    rows = corpus(4, 80)
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOC_SCHEMA).repartition(4)).collect()
    prints = [(r[0], fingerprint(r[1])) for r in rows]
    assert {r.id: r.fingerprint for r in got} == dict(prints)
    assert {r.id: r.component_id for r in got} == components(prints, 4)


@pytest.mark.parametrize("limit", [0, 1, 3, 4, 5])
def test_anchors_bring_every_near_pair_together(spark, limit):
    rng = random.Random(limit)
    prints = []
    for _ in range(40):
        x = rng.getrandbits(64)
        prints += [x] + [x ^ sum(1 << b for b in rng.sample(range(64), rng.choice([limit, limit + 1]))) for _ in range(3)]
    signed = sorted({p - (p >> 63 << 64) for p in prints})
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    anchored = frame.mapInArrow(simhash._anchored(limit), "anchor long, fingerprint long")
    links = anchored.groupBy((anchored.anchor % 7).alias("b")).applyInArrow(simhash._linked(limit), "u long, v long")
    pairs = [(p, p) for p in signed] + [tuple(r) for r in links.collect()]
    want = components([(p, p) for p in signed], limit)
    label = {p: p for p in signed}
    for _ in signed:
        for u, v in pairs:
            label[u] = label[v] = min(label[u], label[v])
    assert label == want


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (5, "A B C D E F"), (None, "alone here"), (3, None), (8, " ")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (3, 3), (5, 5), (8, 3)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 60, 5000) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (None, c), (None, c), (None, a), (2, d), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, simhash.first_of_each_group(docs).collect()), key=str) == sorted([(1, a), (3, b), (None, c), (2, d), (4, None)], key=str)
    assert simhash.first_of_each_group(docs.where("doc_id = 2")).count() == 2
