"""Pack tokenised documents into as few fixed-length sequences as possible.

A packing depends only on how many pieces there are of each length, at most
as many counts as a sequence has tokens.  A grouping genetic algorithm works
on these counts.  Its genes are bins: a pattern of lengths and how often the
packing uses it.  Crossover injects whole well-filled bins of one packing into
another, removes bins there that would use a piece twice, and places the
displaced pieces by best fit.  Populations evolve as islands, one in each Spark
task, and the best packing of every island moves to all others between epochs.

The pieces then take their places by number within their length, so neither
pieces nor bins ever meet in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.tokens import default_tokenizer, encoder
from fundlake.llm.words import bounded_slices

#: Lengths in a bin, longest first, and the number of such bins.
Packing = dict[tuple[int, ...], int]


def _best_fit(counts: np.ndarray, packing: Packing, rng: np.random.Generator | None = None) -> None:
    """Add bins for all pieces in ``counts`` (indexed by length), which become 0.

    Each bin starts with the longest piece left and takes the longest that
    fits, or two that fill it.  The same bin is made as often as pieces last.
    """
    capacity = len(counts) - 1
    there = counts > 0
    while True:
        longest = int(capacity - np.argmax(there[::-1]))
        if not there[longest]:
            return
        pattern, room = [longest], capacity - longest
        while room:
            left = there[: room + 1].copy()
            for n in set(pattern):
                if n <= room and counts[n] <= pattern.count(n):
                    left[n] = False
            fits = np.flatnonzero(left)
            if not len(fits):
                break
            if fits[-1] != room:
                pairs = fits[left[room - fits]]
                pairs = pairs[(2 * pairs != room) | (counts[pairs] > 1 + sum(n * 2 == room for n in pattern))]
                fits = pairs if len(pairs) else fits[-1:]
            pick = int(fits[-1] if rng is None or len(fits) == 1 else fits[rng.integers(max(0, len(fits) - 8), len(fits))])
            pattern.append(pick)
            room -= pick
        used = {n: pattern.count(n) for n in pattern}
        times = min(int(counts[n]) // k for n, k in used.items())
        for n, k in used.items():
            counts[n] -= k * times
            there[n] = counts[n] > 0
        key = tuple(sorted(pattern, reverse=True))
        packing[key] = packing.get(key, 0) + times


def _fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Bins, then how evenly they are filled: fewer and less even is better."""
    return sum(packing.values()), -sum(m * (sum(p) / capacity) ** 2 for p, m in packing.items())


def _crossed(packing: Packing, donor: Packing, counts: np.ndarray, rng: np.random.Generator) -> Packing:
    """``packing`` with some of the donor's well-filled bins in it."""
    capacity = len(counts) - 1
    full = [p for p in donor if sum(p) >= capacity - capacity // 500]
    if not full:
        full = list(donor)
    chosen = {full[i]: donor[full[i]] for i in rng.choice(len(full), max(1, int(len(full) * rng.uniform(0.1, 0.6))), replace=False)}
    left = counts.copy()
    for p, m in chosen.items():
        for n in p:
            left[n] -= m
    child = dict(chosen)
    emptiest = sorted(packing, key=lambda p: (-sum(p), p))
    spared = len(emptiest) - int(len(emptiest) * rng.uniform(0, 0.1))
    for p in emptiest[:spared]:
        m = min(packing[p], *(int(left[n]) // p.count(n) for n in set(p)))
        if m > 0:
            child[p] = child.get(p, 0) + m
            for n in p:
                left[n] -= m
    _best_fit(left, child, rng)
    return child


def _rows(packing: Packing) -> tuple[list[list[int]], list[int]]:
    return [list(p) for p in packing], list(packing.values())


def _island(counts: np.ndarray, elites: list[Packing], generations: int, population: int):
    """Evolve one population for each row; return its best packing."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        capacity = len(counts) - 1
        bound = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
        for seed in (s for b in batches for s in b["seed"]):
            rng = np.random.default_rng(int(seed))
            members = list(elites)
            while len(members) < population:
                members.append({})
                _best_fit(counts.copy(), members[-1], rng if len(members) > 1 else None)
            scores = [_fitness(m, capacity) for m in members]
            for _ in range(generations):
                if min(scores)[0] <= bound:
                    break
                a, b = rng.choice(len(members), 2, replace=False)
                if scores[b] < scores[a]:
                    a, b = b, a
                child = _crossed(members[a], members[b], counts, rng)
                score, worst = _fitness(child, capacity), max(range(len(members)), key=scores.__getitem__)
                if score < scores[worst] and score not in scores:
                    members[worst], scores[worst] = child, score
            patterns, times = _rows(members[min(range(len(members)), key=scores.__getitem__)])
            yield pd.DataFrame({"patterns": [patterns], "times": [times]})

    return run


def plan_packing(spark: SparkSession, counts: np.ndarray, islands: int = 4, epochs: int = 3, generations: int = 12, population: int = 6) -> Packing:
    """A packing of ``counts[n]`` pieces of each length n into bins of ``len(counts) - 1``."""
    capacity = len(counts) - 1
    best: Packing = {}
    _best_fit(counts.copy(), best)
    elites = [best] if best else []
    bound = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
    for epoch in range(epochs):
        if not elites or min(_fitness(e, capacity) for e in elites)[0] <= bound:
            break
        seeds = spark.range(epoch * islands, (epoch + 1) * islands, 1, islands).withColumnRenamed("id", "seed")
        found = seeds.mapInPandas(_island(counts, elites, generations, max(population, len(elites) + 1)), "patterns array<array<int>>, times array<long>")
        elites = [dict(zip(map(tuple, r["patterns"]), r["times"])) for r in found.collect()]
    return min(elites, key=lambda e: _fitness(e, capacity), default={})


def _places(packing: Packing) -> tuple[np.ndarray, ...]:
    """For each length its places in order: length, first number, sequence of that number, offset."""
    rows, given, sequence = [], {}, 0
    for pattern in sorted(packing, reverse=True):
        times, offset = packing[pattern], 0
        for n in pattern:
            rows.append((n, given.get(n, 0), sequence, offset))
            given[n] = given.get(n, 0) + times
            offset += n
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def _placed(places: tuple[np.ndarray, ...], schema: pa.Schema):
    lengths, firsts, sequences, offsets = places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (lengths << 40) + firsts
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.searchsorted(keys, (length << 40) + number, side="right") - 1
            columns = [batch.column(n) for n in schema.names[:-2]]
            yield pa.record_batch([*columns, pa.array(sequences[at] + number - firsts[at]), pa.array(offsets[at])], schema=schema)

    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32) with sequence_id and offset.

    Lengths are 1 to ``capacity``.  Offsets leave no gaps from 0 on.
    """
    spark = pieces.sparkSession
    pieces = pieces.checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan_packing(spark, counts))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    within = Window.partitionBy("length", "salt")
    before = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = before.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).drop("n")
    numbered = (
        salted.withColumn("number", F.row_number().over(within.orderBy("doc_id", "piece")) - 1)
        .join(before, ["length", "salt"])
        .withColumn("number", (F.col("number") + F.col("before")).cast("long"))
    )
    types = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    return numbered.mapInArrow(_placed(places, pa.schema(types)), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _cut(path: str, capacity: int, end: int):
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_slices(whole, "text"):
                rows = []
                for key, ids in zip(batch.column("doc_id").to_pylist(), encoder(path).ids(batch.column("text"), end)):
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, end: int = 0, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each document's tokens go: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every text gets the id ``end`` after its tokens; a missing text has only
    this.  Texts longer than ``capacity`` are cut, the last piece being the
    shorter one.  Repeated rows are packed as often as they occur.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = rows.mapInArrow(_cut(tokenizer or default_tokenizer(), capacity, end), "doc_id long, piece int, start long, length long, ids_crc32 long")
    return pack_pieces(pieces, capacity)
