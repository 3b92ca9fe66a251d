import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import passages
from fundlake.llm.words import split_words
from tests.llm.helpers import DOC_SCHEMA, corpus, prose, words_of


def expected(rows, width):
    first = {}
    for key, text in rows:
        ws = words_of(text)
        for i in range(len(ws) - width + 1):
            w = tuple(ws[i : i + width])
            first[w] = min(first.get(w, key), key)
    out = []
    for key, text in rows:
        ws, gone = words_of(text), set()
        for i in range(len(ws) - width + 1):
            if first[tuple(ws[i : i + width])] < key:
                gone |= set(range(i, i + width))
        out.append((len(ws), len(gone), [w for i, w in enumerate(ws) if i not in gone]))
    return out


@pytest.mark.parametrize("seed,width,parts", [(1, 13, 5), (2, 5, 1), (3, 13, 40)])
def test_equals_brute_force(spark, seed, width, parts):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, DOC_SCHEMA).repartition(parts)
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs, width).collect()}
    assert len(got) == len(rows)
    for (key, text, *_), (n, gone, kept) in zip(rows, expected([r[:2] for r in rows], width)):
        r = got[key]
        assert (r.n_words, r.n_removed, words_of(r.kept_text)) == (n, gone, kept)
        if not gone:
            assert r.kept_text == text


def test_odd_rows_and_clashing_columns(spark):
    text = prose(random.Random(5), 40)
    rows = [(None, text, 1), (None, text, 2), (4, text, 3), (4, text, 4), (9, text + " more", 5), (2, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = [r for r in passages.remove_repeated_passages(docs).collect() if r.text]
    assert sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in got) == [(4, 40, 0), (4, 40, 0), (9, 41, 40), (99, 40, 40), (99, 40, 40)]


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def _largest_share(docs, frequent, buckets=40):
    """Part of all packed words that the fullest bucket gets."""
    batch = pa.record_batch([pa.array(range(len(docs))), pa.array(range(len(docs))), pa.array(docs)], names=["key", "mark", "text"])
    sizes = Counter()
    for out in passages._packed(13, buckets, frequent)(iter([batch])):
        for bucket, strings in zip(out["bucket"].to_pylist(), out["strings"].to_pylist()):
            sizes[bucket] += sum(map(len, passages._unpack(strings)[1])) if strings else 0
    return max(sizes.values()) / sum(sizes.values())


def test_a_common_run_does_not_crowd_a_bucket(spark, monkeypatch):
    rng = random.Random(9)

    def run_hash(run):
        return int(passages._runs(split_words([run.encode()]).hashes(), np.zeros(0, np.uint64))[0])

    common = min((f"the {i}" for i in range(500)), key=run_hash)  # nearly every window around it has it as its smallest run
    docs = [" ".join(f"{prose(rng, 9, 10**6)} {common}" for _ in range(40)) for _ in range(250)]
    frame = spark.createDataFrame([(i, i, d) for i, d in enumerate(docs)], "key long, mark long, text string")
    monkeypatch.setattr(passages, "SAMPLED", 1)
    frequent = passages._frequent_runs(frame)
    assert frequent.tolist() == [run_hash(common)]
    assert _largest_share(docs, frequent) < 0.08 < 0.5 < _largest_share(docs, frequent[:0])


def test_frequent_runs_do_not_change_the_result(spark, monkeypatch):
    docs = spark.createDataFrame(corpus(6), DOC_SCHEMA).repartition(6)
    want = passages.remove_repeated_passages(docs).collect()
    monkeypatch.setattr(passages, "SAMPLED", 1)
    monkeypatch.setattr(passages, "FREQUENT", 3)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 1000)
    assert sorted(passages.remove_repeated_passages(docs).collect(), key=str) == sorted(want, key=str)
