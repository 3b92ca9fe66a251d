import random

import pytest

from fundlake.llm import repeated_bytes
from fundlake.llm.suffixes import suffix_array
from tests.llm.helpers import DOC_SCHEMA, corpus, prose


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        letters = rng.choice([1, 2, 3, 5, 200])
        data = bytes(rng.randrange(letters) for _ in range(rng.randrange(40))) * rng.choice([1, 1, 3])
        assert suffix_array(data).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def expected(rows, width):
    """(key, bytes, removed, spans, kept) of every row, by a dictionary of all windows."""
    seen, out = set(), []
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                gone[i : i + width] = [True] * width
            seen.add(data[i : i + width])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((key, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("seed,width,parts", [(1, 100, 5), (2, 30, 1), (3, 50, 40)])
def test_equals_brute_force(spark, seed, width, parts):
    rows = [(r[0], r[1] or "") for r in corpus(seed, 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = repeated_bytes.remove_repeated_bytes(docs, width).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes").collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == expected(rows, width)


def test_odd_rows_and_clashing_columns(spark):
    text = prose(random.Random(5), 60)
    size = len(text)
    rows = [(None, text, 1), (4, text, 2), (4, text, 3), (9, text + " more", 4), (2, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int")
    got = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert sorted((r.doc_id or 99, r.n_bytes, r.n_removed) for r in got) == [(2, 0, 0), (4, size, 0), (4, size, 0), (9, size + 5, size), (99, size, size)]


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
