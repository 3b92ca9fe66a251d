"""Remove passages that an earlier document already has, by windows of words.

Super-k-mer partitioning: every window of ``width`` words has a minimiser,
its smallest hashed run of two words.  Consecutive windows that share a
minimiser travel as one packed string to the bucket of that minimiser, so a
window always meets its copies there, and neighbouring windows do not repeat
their words on the way.  Sorting a bucket's windows gives the earliest
document of each one.

Windows repeated inside a batch of input are settled before the shuffle: only
the batch's earliest document asks its bucket.  A passage that a third of all
documents share so sends one string for each batch, not one for each copy.

The number of buckets follows from the size of the texts, so that a bucket
fits in a task's memory.  Runs of words that are frequent in a sample come last
in the order of minimisers: a window only goes to the bucket of a common run if
it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words as W

MINIMISER_WORDS = 2
#: Bytes of text for each bucket; its strings take about three times as much, and sorting them thirty times that.
BUCKET_BYTES = 1 << 21
#: One document in so many is searched for frequent runs, which only decide where windows meet.
SAMPLED = 32
#: A run is frequent if the sample says that it occurs this often; with every window around it that fills half a bucket.
FREQUENT = 8000
MOST_FREQUENT_RUNS = 1 << 16

_SPAN = "key long, mark long, span long"
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _repeated(hashes: np.ndarray, at: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Which windows (first words ``at``, documents ``keys``) also start in a document with a smaller key."""
    found = W.span_hashes(hashes, width)[at]
    order = np.lexsort((keys, found))
    found, at, keys = found[order], at[order], keys[order]
    head = np.maximum.accumulate(np.where(np.r_[True, found[1:] != found[:-1]], np.arange(len(found)), 0))
    later = np.flatnonzero(keys > keys[head])
    same = np.ones(len(later), bool)
    for k in range(width):
        same &= hashes[at[later] + k] == hashes[at[head[later]] + k]
    out = np.zeros(len(at), bool)
    out[order[later[same]]] = True
    return out


def _spans(row: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows at word ``at`` of document ``row``, both ascending, as (row, first word << 32 | end) of joined spans."""
    new = np.r_[True, (row[1:] != row[:-1]) | (at[1:] > at[:-1] + width)] if len(at) else np.zeros(0, bool)
    last = np.r_[new[1:], True] if len(at) else new
    return row[new], (at[new] << 32) | (at[last] + width)


def _runs(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hash of every run of two words, those of ``frequent`` runs above all others."""
    runs = W.span_hashes(hashes, MINIMISER_WORDS) >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)
        runs = np.where(frequent[at] == runs, runs | np.uint64(1 << 63), runs)
    return runs


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of two words that occur more than once in a batch."""
    for whole in batches:
        for batch in W.bounded_slices(whole, "text"):
            runs, n = np.unique(_runs(W.split_words(W.as_bytes(batch.column("text"))).hashes(), np.zeros(0, np.uint64)), return_counts=True)
            yield pa.record_batch([pa.array(runs[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["run", "n"])


def _frequent_runs(rows: DataFrame) -> np.ndarray:
    """Hashes of the most frequent runs of two words, ascending."""
    sample = rows.where(F.pmod(F.xxhash64("key", "mark"), F.lit(SAMPLED)) == 0).select("text")
    counted = sample.mapInArrow(_repeated_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    most = counted.where(F.col("n") * SAMPLED > FREQUENT).orderBy(F.desc("n"), "run").limit(MOST_FREQUENT_RUNS)
    return np.sort(np.array([r["run"] for r in most.collect()], np.int64).view(np.uint64))


def _pack(columns: list[np.ndarray], strings: list[bytes]) -> bytes:
    """Columns of whole numbers, one value for each string, and the strings."""
    numbers = np.vstack([*columns, [len(s) for s in strings]]).astype("<i8")
    return zstandard.compress(b"".join([len(strings).to_bytes(8, "little"), numbers.tobytes(), *strings]), 3)


def _unpack(packed: bytes) -> tuple[np.ndarray, list[bytes]]:
    """(keys, marks and places as rows, strings) that ``_pack`` was given."""
    data = zstandard.decompress(packed)
    n = int.from_bytes(data[:8], "little")
    numbers = np.frombuffer(data, "<i8", 4 * n, 8).reshape(4, n)
    ends = (8 + 32 * n + np.cumsum(numbers[3])).tolist()
    return numbers[:3], [data[i:j] for i, j in zip([8 + 32 * n, *ends], ends)]


def _packed(width: int, buckets: int, frequent: np.ndarray):
    """Map batches of (key, mark, text) to settled spans and to packed strings for their buckets."""
    schema = pa.schema([("bucket", pa.int32()), ("strings", pa.binary()), ("key", pa.int64()), ("mark", pa.int64()), ("span", pa.int64())])

    def strings(words: W.Words, keys, marks, hashes, open_at) -> Iterator[tuple[int, bytes]]:
        least = W.sliding_minimum(_runs(hashes, frequent), width - MINIMISER_WORDS + 1)[open_at]
        text = words.text[open_at]
        new = np.r_[True, (open_at[1:] != open_at[:-1] + 1) | (least[1:] != least[:-1]) | (text[1:] != text[:-1])]
        first, last = open_at[new], open_at[np.r_[new[1:], True]]
        bucket = (W.mixed(least[new]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, first, last = bucket[order], first[order], last[order]
        text = words.text[first]
        a, b = words.starts[first].tolist(), words.ends[last + width - 1].tolist()
        packed = [words.data[i:j] for i, j in zip(a, b)]
        at = first - words.firsts()[text]
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield int(bucket[lo]), _pack([keys[text[lo:hi]], marks[text[lo:hi]], at[lo:hi]], packed[lo:hi])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in W.bounded_slices(whole, "text"):
                keys, marks = (batch.column(c).to_numpy() for c in ("key", "mark"))
                words = W.split_words(W.as_bytes(batch.column("text")))
                n = len(words.starts) - width + 1
                at = np.flatnonzero(words.text[:n] == words.text[width - 1 :]) if n > 0 else np.zeros(0, np.int64)
                if not len(at):
                    continue
                hashes = words.hashes()
                settled = _repeated(hashes, at, keys[words.text[at]], width)
                row, span = _spans(words.text[at[settled]], (at - words.firsts()[words.text[at]])[settled], width)
                if len(row):
                    yield pa.record_batch([pa.array((marks[row] % buckets).astype(np.int32)), pa.nulls(len(row), pa.binary()), pa.array(keys[row]), pa.array(marks[row]), pa.array(span)], schema=schema)
                if not settled.all():
                    made = list(strings(words, keys, marks, hashes, at[~settled]))
                    none = pa.nulls(len(made), pa.int64())
                    yield pa.record_batch([pa.array([b for b, _ in made], pa.int32()), pa.array([s for _, s in made], pa.binary()), none, none, none], schema=schema)

    return run


def _counted(width: int):
    """Sort the windows of one bucket; return the spans whose windows an earlier document has."""

    def run(bucket: pa.Table) -> pa.Table:
        settled = bucket.filter(bucket["span"].is_valid()).select(["key", "mark", "span"])
        packed = [s for s in bucket["strings"].to_pylist() if s is not None]
        if not packed:
            return settled
        numbers, strings = zip(*map(_unpack, packed))
        keys, marks, start = np.hstack(numbers)
        words = W.split_words(list(chain.from_iterable(strings)))
        n = len(words.starts) - width + 1
        at = np.flatnonzero(words.text[:n] == words.text[width - 1 :])
        at = at[_repeated(words.hashes(), at, keys[words.text[at]], width)]
        text = words.text[at]
        row, span = _spans(text, at - words.firsts()[text] + start[text], width)
        found = pa.table({"key": keys[row], "mark": marks[row], "span": span})
        return pa.concat_tables([settled, found])

    return run


def _cut(text: str | None, spans: np.ndarray | None) -> tuple[int, int, str | None]:
    """Words of the text, words in the spans, and the text without these words and the white space after each."""
    if text is None:
        return 0, 0, None
    data = text.encode()
    if spans is None or not len(spans):
        return len(data.split()), 0, text
    white = _WHITE[np.frombuffer(data, np.uint8)]
    starts = np.flatnonzero(~white & np.r_[True, white[:-1]])
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, spans >> 32, 1)
    np.add.at(edges, spans & 0xFFFFFFFF, -1)
    gone = np.cumsum(edges[:-1]) > 0
    byte_gone = np.repeat(np.r_[False, gone], np.diff(np.r_[0, starts, len(data)]))
    return len(starts), int(gone.sum()), np.frombuffer(data, np.uint8)[~byte_gone].tobytes().decode()


def remove_repeated_passages(docs: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with columns n_words, n_removed and kept_text (replaced where they exist already).

    A word goes if a window of ``width`` words that covers it also starts in a
    document with a smaller id; windows are judged on the input texts.  The
    rest of a text keeps its own white space.  A missing text stays missing
    and has no words.  Rows without an id count as later than all others, and
    rows with equal ids never remove each other's words.
    """
    if width <= MINIMISER_WORDS:
        raise ValueError(f"width must be over {MINIMISER_WORDS}")
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(W.LAST_ID))
    mark = F.xxhash64(text_column)
    rows = docs.select(key.alias("key"), mark.alias("mark"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    packed = rows.mapInArrow(_packed(width, buckets, _frequent_runs(rows)), "bucket int, strings binary, key long, mark long, span long")
    spans = (
        packed.groupBy("bucket").applyInArrow(_counted(width), _SPAN)
        .groupBy(F.col("key").alias("__key"), F.col("mark").alias("__mark"))
        .agg(F.collect_list("span").alias("__spans"))
    )

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, s) for t, s in zip(text, spans)], columns=["n_words", "n_removed", "kept_text"])

    cut = cut.asNondeterministic()  # else a filter on the result cuts every text a second time
    joined = docs.join(spans, (key == F.col("__key")) & (mark == F.col("__mark")), "left")
    made = joined.withColumn("__cut", cut(F.col(text_column), F.col("__spans"))).drop("__key", "__mark", "__spans")
    return made.withColumns({c: F.col(f"__cut.{c}") for c in ("n_words", "n_removed", "kept_text")}).drop("__cut")
