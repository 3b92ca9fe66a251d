"""Remove byte strings that occur earlier in the corpus, by suffix arrays of shared parts.

A suffix array of the whole corpus can't be built in pieces, so texts are first
dealt out such that equal windows of ``width`` bytes meet:

1. Consecutive windows with the same smallest hashed gram form one string.
   Only hashes and places of these strings travel.  Of equal strings all but
   the earliest are repeats.
2. Different strings with the same gram may still share windows.  Their
   windows are dealt out again by a gram nearly as long as a window.
3. The different strings that still meet travel once more, now with their
   bytes, and go through suffix arrays, where equal windows are neighbours.

Equal strings in one batch of input are settled before a shuffle, so a passage
that a third of all documents share sends one string for each batch.  Strings
of the last rounds differ in at most ``width - NARROW_GRAM`` bytes at either
end, so even a gram that all documents have brings few different ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words as W
from fundlake.llm.suffixes import suffix_array

#: Share of a window that its gram takes in the first round and in the others.
WIDE_GRAM, NARROW_GRAM = 0.5, 0.96
BUCKETS_A_PARTITION = 4
#: Bytes of one suffix array; strings with the same gram stay together.
ARRAY_BYTES = 1 << 18
#: Ends every string in a suffix array; no UTF-8 text has this byte.
END = b"\xff"

_DEALT = "bucket int, rows binary, strings binary"
_FOUND = "key long, mark long, span long, open boolean"
_DEALT_ARROW = pa.schema([("bucket", pa.int32()), ("rows", pa.binary()), ("strings", pa.binary())])


def _runs(values: np.ndarray, at: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of every run of windows ``at`` with the same smallest gram, and that gram's hash."""
    grams = W.span_hashes(values, gram)
    least = W.sliding_minimum(grams, width - gram + 1)[at]
    leaves = grams[at] == least  # so no run has a window twice
    new = np.r_[True, (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1]) | leaves[:-1]]
    return at[new], at[np.r_[new[1:], True]], least[new]


def _heads(same: np.ndarray) -> np.ndarray:
    """For sorted rows, of which ``same`` equal the one before: the first row equal to each."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def _settled(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram, string, key, mark, place, size) rows in order, which of them are the earliest of their string, and which are repeats.

    A row that comes twice, because a document does, is neither at its second time.
    """
    rows = rows[np.lexsort(rows[:, 4::-1].T)]
    same = np.r_[False, (rows[1:, :2] == rows[:-1, :2]).all(axis=1)] if len(rows) else np.zeros(0, bool)
    repeats = (rows[:, 2:5] != rows[_heads(same), 2:5]).any(axis=1)
    return rows, ~same, repeats


def _contested(rows: np.ndarray) -> np.ndarray:
    """Which rows, sorted by gram, share theirs with another."""
    same = rows[1:, 0] == rows[:-1, 0]
    return np.r_[False, same] | np.r_[same, False] if len(rows) else np.zeros(0, bool)


def _joined(keys: np.ndarray, marks: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_open: bool) -> pa.Table:
    """Spans of bytes, those that touch or overlap as one."""
    order = np.lexsort((starts, marks, keys))
    keys, marks, starts, ends = keys[order], marks[order], starts[order], ends[order]
    if len(keys):
        other = (keys[1:] != keys[:-1]) | (marks[1:] != marks[:-1])
        new = np.r_[True, other | (starts[1:] > ends[:-1])]
        first = np.flatnonzero(new)
        keys, marks, starts, ends = keys[first], marks[first], starts[first], np.maximum.reduceat(ends, first)
    return pa.table({"key": keys, "mark": marks, "span": (starts << 32) | ends, "open": np.full(len(keys), is_open)})


def _spans(rows: np.ndarray, is_open: bool = False) -> pa.Table:
    return _joined(rows[:, 2], rows[:, 3], rows[:, 4], rows[:, 4] + rows[:, 5], is_open)


def _open_windows(sizes: np.ndarray, width: int, asked: list | None) -> np.ndarray:
    """Starts of all windows inside one text, or of those inside its ``asked`` spans."""
    firsts = np.cumsum(sizes) - sizes
    edges = np.zeros(int(sizes.sum()) + 1, np.int64)
    if asked is None:
        full = sizes >= width
        lo, hi = firsts[full], (firsts + sizes - width + 1)[full]
    else:
        spans = np.concatenate([np.asarray(a, np.int64) for a in asked])
        base = np.repeat(firsts, [len(a) for a in asked])
        lo, hi = base + (spans >> 32), base + (spans & 0xFFFFFFFF) - width + 1
    np.add.at(edges, lo, 1)
    np.add.at(edges, hi, -1)
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0)


def _pack_rows(rows: np.ndarray) -> bytes:
    """Rows of six numbers, first the lowest byte of each, then the next: high bytes are mostly zero and take no room."""
    return zstandard.compress(np.ascontiguousarray(rows[:, :6], "<i8").view(np.uint8).T.tobytes(), 1)


def _unpack_rows(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(48, -1).T).view("<i8")


def _dealt(width: int, gram: int, buckets: int, text_column: str, within: bool = True, with_strings: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Map texts, or their asked spans if ``within``, to strings for their buckets; repeats inside a batch go along as spans, without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for whole in batches:
            for batch in W.bounded_slices(whole, text_column):
                texts = [t or b"" for t in W.as_bytes(batch.column(text_column))]
                sizes = np.array([len(t) for t in texts], np.int64)
                at = _open_windows(sizes, width, batch.column("__asked").to_pylist() if within else None)
                if not len(at):
                    continue
                data = b"".join(texts)
                values = W.byte_values(data)
                first, last, grams = _runs(values, at, width, gram)
                ends = last + width
                firsts = np.cumsum(sizes) - sizes
                text = np.searchsorted(firsts, first, side="right") - 1
                keys, marks = (batch.column(c).to_numpy()[text] for c in ("__key", "__mark"))
                strings = W.hashes_between(values, first, ends)
                rows = np.column_stack([grams.view(np.int64), strings.view(np.int64), keys, marks, first - firsts[text], ends - first, firsts[text]])
                rows, earliest, repeats = _settled(rows)
                gone = _spans(rows[repeats])
                sent = rows[earliest]
                bucket = (sent[:, 0].view(np.uint64) >> np.uint64(8)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                sent, bucket = sent[order], bucket[order].astype(np.int64)
                # a bucket needs fewer bits to tell its grams apart; chance meetings do no harm
                sent[:, 0] = sent[:, 0].view(np.uint64) >> np.uint64(24)
                edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
                out = []
                for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    part = sent[lo:hi]
                    packed = None
                    if with_strings:
                        begins = (part[:, 6] + part[:, 4]).tolist()
                        packed = pack.compress(b"".join([data[b : b + n] for b, n in zip(begins, part[:, 5].tolist())]))
                    out.append((int(bucket[lo]), _pack_rows(part), packed))
                if gone.num_rows:
                    table = np.column_stack([gone[c].to_numpy() for c in ("key", "mark", "span")])
                    out.append((int(table[0, 1] % buckets), None, pack.compress(table.T.tobytes())))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _DEALT_ARROW.types)], schema=_DEALT_ARROW)

    return run


def _unpacked(bucket: pa.Table) -> tuple[pa.Table, np.ndarray, list[bytes]]:
    """Settled spans, rows and strings of a bucket."""
    unpack = zstandard.ZstdDecompressor()
    rows, strings, gone = [np.zeros((0, 6), np.int64)], [], [np.zeros((0, 3), np.int64)]
    for packed, text in zip(bucket["rows"].to_pylist(), bucket["strings"].to_pylist()):
        if packed is None:
            gone.append(np.frombuffer(unpack.decompress(text), np.int64).reshape(3, -1).T)
            continue
        rows.append(_unpack_rows(packed))
        if text is not None:
            strings.append(unpack.decompress(text))
    spans = np.concatenate(gone)
    table = pa.table({"key": spans[:, 0], "mark": spans[:, 1], "span": spans[:, 2], "open": np.zeros(len(spans), bool)})
    return table, np.concatenate(rows), strings


def _compared(bucket: pa.Table) -> pa.Table:
    """Repeats among the strings of a bucket, and as open spans the strings that may share windows with others."""
    gone, rows, _ = _unpacked(bucket)
    rows, earliest, repeats = _settled(rows)
    first = rows[earliest]
    return pa.concat_tables([gone, _spans(rows[repeats]), _spans(first[_contested(first)], True)])


def _repeated_windows(rows: np.ndarray, strings: list[bytes], width: int) -> pa.Table:
    """Windows of the strings that start earlier in another of them, found as neighbours in a suffix array."""
    data = END.join(strings) + END
    sizes = rows[:, 5]
    firsts = np.cumsum(sizes + 1) - sizes - 1
    row = np.repeat(np.arange(len(rows)), sizes + 1)
    order = suffix_array(data)
    order = order[order + width <= (firsts + sizes)[row[order]]]
    letters = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), width)
    same = np.zeros(len(order), bool)
    for lo in range(1, len(order), 1 << 16):
        part = order[lo - 1 : lo + (1 << 16)]
        same[lo : lo + len(part) - 1] = (letters[part[1:]] == letters[part[:-1]]).all(axis=1)
    row = row[order]
    places = np.column_stack([_heads(same), rows[row, 2], rows[row, 3], rows[row, 4] + order - firsts[row]])
    places = places[np.lexsort(places[:, ::-1].T)]
    head = _heads(np.r_[False, places[1:, 0] == places[:-1, 0]])
    found = places[(places[:, 1:] != places[head, 1:]).any(axis=1)]
    return _joined(found[:, 1], found[:, 2], found[:, 3], found[:, 3] + width, False)


def _sorted(width: int) -> Callable[[pa.Table], pa.Table]:
    """Repeats among the strings of a bucket, whole or in part."""

    def run(bucket: pa.Table) -> pa.Table:
        gone, rows, packed = _unpacked(bucket)
        data = b"".join(packed)
        begins = np.cumsum(rows[:, 5]) - rows[:, 5]
        rows, earliest, repeats = _settled(np.column_stack([rows, begins]))
        first = rows[earliest]
        first = first[_contested(first)]
        found = [gone, _spans(rows[repeats])]
        if len(first):
            opens = np.flatnonzero(np.r_[True, first[1:, 0] != first[:-1, 0]])
            before = (np.cumsum(first[:, 5]) - first[:, 5])[opens] // ARRAY_BYTES
            edges = [*opens[np.r_[True, before[1:] != before[:-1]]].tolist(), len(first)]
            for lo, hi in zip(edges[:-1], edges[1:]):
                part = first[lo:hi]
                found.append(_repeated_windows(part, [data[b : b + n] for b, n in part[:, [6, 5]].tolist()], width))
        return pa.concat_tables(found)

    return run


def _cut(text: str | None, spans: np.ndarray | None) -> tuple[int, int, int, bytes]:
    data = (text or "").encode()
    if spans is None or not len(spans):
        return len(data), 0, 0, data
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, spans >> 32, 1)
    np.add.at(edges, spans & 0xFFFFFFFF, -1)
    gone = np.cumsum(edges[:-1]) > 0
    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), n_spans, np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeated_bytes(docs: DataFrame, width: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with columns n_bytes, n_removed, n_spans and kept_bytes (replaced where they exist already).

    A byte of the UTF-8 text goes if a string of ``width`` bytes that covers it
    also starts earlier: in a document with a smaller id, or further ahead in
    the same one.  Strings are judged on the input texts.  What is left may
    begin or end inside a character, so it is binary.  A missing text counts
    as empty.  Rows without an id come after all others, rows with equal ids
    in a fixed order by their texts; equal rows keep or lose the same bytes.
    """
    wide, narrow = round(width * WIDE_GRAM), round(width * NARROW_GRAM)
    if not 0 < wide < narrow < width:
        raise ValueError("width is too small")
    buckets = BUCKETS_A_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key, mark = F.coalesce(F.col(id_column).cast("long"), F.lit(W.LAST_ID)), F.xxhash64(text_column)
    # both joins below take all columns of these rows, so they share one shuffle of the texts
    rows = docs.withColumns({"__key": key, "__mark": mark})
    texts = rows.select("__key", "__mark", text_column)
    found = texts.mapInArrow(_dealt(width, wide, buckets, text_column, within=False), _DEALT).groupBy("bucket").applyInArrow(_compared, _FOUND).checkpoint()
    place = [F.col("key").alias("__key"), F.col("mark").alias("__mark")]

    def contested(found: DataFrame) -> DataFrame:
        return rows.join(found.where("open").groupBy(*place).agg(F.collect_list("span").alias("__asked")), ["__key", "__mark"])

    again = contested(found).mapInArrow(_dealt(width, narrow, buckets, text_column), _DEALT).groupBy("bucket").applyInArrow(_compared, _FOUND)
    parts = contested(again).mapInArrow(_dealt(width, narrow, buckets, text_column, with_strings=True), _DEALT).groupBy("bucket").applyInArrow(_sorted(width), _FOUND)
    whole = found.unionByName(again).where(~F.col("open"))
    spans = whole.unionByName(parts).groupBy(*place).agg(F.collect_list("span").alias("__spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, s) for t, s in zip(text, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept_bytes"])

    joined = rows.join(spans, ["__key", "__mark"], "left")
    made = joined.withColumn("__cut", cut(F.col(text_column), F.col("__spans"))).drop("__key", "__mark", "__spans")
    return made.withColumns({c: F.col(f"__cut.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept_bytes")}).drop("__cut")
