import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundlake.llm import packing
from fundlake.llm.tokens import TOKENIZER_FILE, encoder
from tests.llm.helpers import DOC_SCHEMA, corpus


def checked(packing_, counts):
    used = np.zeros_like(counts)
    for pattern, times in packing_.items():
        assert sum(pattern) < len(counts) and times > 0
        for n in pattern:
            used[n] += times
    assert (used == counts).all()
    return sum(packing_.values())


def test_evolution_beats_best_fit(spark):
    # triples that fill a bin exactly; best fit alone misses many
    rng, capacity = np.random.default_rng(7), 100
    counts = np.zeros(capacity + 1, np.int64)
    for _ in range(40):
        a, b = rng.integers(26, 40, 2)
        for n in (a, b, capacity - a - b):
            counts[n] += 1
    greedy = {}
    packing._best_fit(counts.copy(), greedy)
    planned = packing.plan_packing(spark, counts, islands=2, epochs=3, generations=60)
    assert 40 <= checked(planned, counts) < checked(greedy, counts)
    child = packing._crossed(greedy, planned, counts, rng)
    checked(child, counts)


@pytest.mark.parametrize("capacity", [16, 200])
def test_places_every_token_once(spark, capacity):
    rows = corpus(6, 50) + [(None, "no id", "en", "s", 1)] * 2
    docs = spark.createDataFrame(rows, DOC_SCHEMA).repartition(4)
    got = packing.pack_documents(docs, capacity).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = {(r.doc_id, r.piece): r for r in got}
    for key, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            r = pieces.pop((key, piece)) if key is not None else pieces[(key, piece)]
            part = np.array(ids[start : start + capacity], "<u4")
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
    assert packing.pack_documents(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_ids_equal_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = ["It's DON'T we'LL x1é,b ß×÷ÿ Àé", "<|endoftext|> a<|b", "ΑΣ İ ǅ 日本 ñ ñ", "\x1ca \x7f \x85 \xa0b", *(f"a{chr(c)}B {chr(c)}" for c in range(1, 0x500))]
    got = encoder(path).ids(pa.array(texts))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
