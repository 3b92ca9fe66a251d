"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; two documents are linked if theirs differ in few
of them.  The anchors are the words of a covering code on each half of the
fingerprint: the Hamming code of length 31 with a free 32nd bit, which has an
anchor within distance 1 of every point.  If two fingerprints differ in at
most 4 (or 5) bits, one half differs in at most 2.  The point midway between
these halves is within 1 of both, and its anchor within 1 of it, so copying
each fingerprint to every anchor within the covering radius plus half the
distance brings any such pair together.  Taking the whole distance would find
the same pairs from nine times as many copies.

Fingerprints are compared once each, however many documents have them, and an
anchor passes on a tree over each set of linked fingerprints, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words as W
from fundlake.operators.identity import connected_components

SEED = 42
MAX_BITS = 5
#: Text bytes hashed at a time; the bits of all their runs take about a hundred times as much.
CHUNK_BYTES = 1 << 20


def _fingerprints(shingle: int):
    """The fingerprint of every text, after the other columns of its row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in W.bounded_slices(whole, "text", CHUNK_BYTES):
                words = W.split_words([t.lower() if t else t for t in W.as_bytes(batch.column("text"))])
                firsts = words.firsts()
                n = np.where(words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0)
                first = np.repeat(firsts - np.concatenate([[0], np.cumsum(n)[:-1]]).astype(np.int64), n) + np.arange(n.sum())
                last = np.minimum(first + shingle, np.repeat(firsts + words.counts, n)) - 1
                digest, data = xxhash.xxh64_intdigest, words.data
                made = np.fromiter((digest(data[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())), np.uint64, len(first))
                out = np.zeros(len(n), np.uint64)
                full = np.flatnonzero(n)
                if len(full):
                    bits = np.unpackbits(made.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
                    starts = np.concatenate([[0], np.cumsum(n[full])[:-1]]).astype(np.int64)
                    ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                    out[full] = np.packbits(2 * ones > n[full][:, None], axis=1).view(">u8").ravel()
                others = {c: batch.column(c) for c in batch.schema.names if c != "text"}
                yield pa.RecordBatch.from_pydict(others | {"fingerprint": pa.array(out.view(np.int64))})

    return run


def _near_anchors(half: np.ndarray, wide: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, anchors) within distance 2 of each 32-bit value if wide, else within 1."""
    rows = np.arange(len(half))
    syndrome = np.zeros(len(half), np.int64)
    for i in range(31):
        syndrome ^= ((half >> i) & 1) * (i + 1)
    nearest = np.where(syndrome > 0, half ^ (1 << np.maximum(syndrome - 1, 0)), half)
    yield rows, nearest
    on = syndrome == 0
    yield rows[on], half[on] ^ (1 << 31)
    if wide:
        yield rows[~on], nearest[~on] ^ (1 << 31)
        for i in range(1, 32):
            other = i ^ syndrome
            pair = ~on & (i < other)
            yield rows[pair], half[pair] ^ (1 << (i - 1)) ^ (1 << (other[pair] - 1))


def _anchored(max_bits: int):
    schema = pa.schema([("anchor", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            for side in (0, 1):
                half = (prints >> (32 * side)) & 0xFFFFFFFF
                for rows, anchors in _near_anchors(half, max_bits > 1):
                    yield pa.record_batch([pa.array(anchors | side << 32), pa.array(prints[rows])], schema=schema)

    return run


def _roots(parent: np.ndarray, x: np.ndarray) -> np.ndarray:
    while True:
        up = parent[x]
        if (up == x).all():
            return x
        x = up


def _linked(max_bits: int):
    """Trees over the linked fingerprints of each anchor, as (u, v)."""

    def run(bucket: pa.Table) -> pa.Table:
        anchor, prints = bucket["anchor"].to_numpy(), bucket["fingerprint"].to_numpy()
        order = np.lexsort((prints, anchor))
        anchor, prints = anchor[order], prints[order]
        parent = np.arange(len(anchor))
        left, step = np.arange(len(anchor)), 1
        while True:
            left = left[left + step < len(anchor)]
            left = left[anchor[left] == anchor[left + step]]
            if not len(left):
                break
            near = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= max_bits]
            a, b = near, near + step
            while len(a):
                a, b = _roots(parent, a), _roots(parent, b)
                apart = a != b
                a, b = a[apart], b[apart]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            step += 1
        root = _roots(parent, np.arange(len(anchor)))
        on = root != np.arange(len(anchor))
        return pa.table({"u": prints[on], "v": prints[root[on]]})

    return run


def simhash_fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every row.

    Texts have A-Z lower-cased.  A bit is set if more than half of the XXH64
    values of the ``shingle``-word runs, repeats included, have it set.  A text
    of fewer words is one run; one without words, or a missing one, gives 0.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_fingerprints(shingle), "id long, fingerprint long")


def _group_labels(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, label) of the fingerprints linked to another one, the same label for all that links connect."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    buckets = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchored = prints.select("fingerprint").distinct().mapInArrow(_anchored(max_bits), "anchor long, fingerprint long")
    links = (
        anchored.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
        .applyInArrow(_linked(max_bits), "u long, v long")
        .distinct()
        .checkpoint()
    )
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def _least_of_groups(prints: DataFrame, max_bits: int, value: Column) -> DataFrame:
    """(fingerprint, least): the smallest ``value`` among all rows of the fingerprint's group."""
    smallest = prints.groupBy("fingerprint").agg(F.min(value).alias("least")).join(_group_labels(prints, max_bits), "fingerprint", "left")
    label = F.coalesce("label", "fingerprint")
    named = smallest.groupBy(label.alias("label")).agg(F.min("least").alias("least"))
    return smallest.select("fingerprint", label.alias("label")).join(named, "label").drop("label")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row, with the smallest id reachable over links.

    Two rows are linked if their fingerprints differ in at most ``max_bits``
    bits (5 at most).  Rows without an id belong to groups but never name one;
    a group of only such rows has no component_id.
    """
    prints = simhash_fingerprints(docs, shingle, id_column, text_column).checkpoint()
    groups = _least_of_groups(prints, max_bits, F.col("id")).withColumnRenamed("least", "component_id")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for every group of near duplicates.

    It is the one with the smallest id, and among rows with that id, or where
    none has an id, the one with the smallest hash of all its columns.  Of
    rows alike in every column one stays.
    """
    row = F.xxhash64(*docs.columns)
    read = docs.select(F.col(id_column).cast("long").alias("id"), row.alias("row"), F.col(text_column).alias("text"))
    prints = read.mapInArrow(_fingerprints(shingle), "id long, row long, fingerprint long")
    prints = prints.groupBy("id", "row", "fingerprint").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    judged = prints.join(_least_of_groups(prints, max_bits, place), "fingerprint")
    first = place.eqNullSafe(F.col("least"))
    # the texts of rows that stay as they are don't move; only those found more than once do
    changed = judged.where(~first | (F.col("n") > 1)).select(F.col("row").alias("__row"), first.alias("__first")).checkpoint()
    stay = docs.join(changed, row == F.col("__row"), "left_anti")
    repeated = changed.where("__first").select("__row")
    if repeated.isEmpty():
        return stay
    once = docs.withColumn("__row", row).join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return stay.unionByName(once.select(docs.columns))
