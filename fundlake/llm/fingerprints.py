"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases by its content alone.  Runs of one symbol become
one; deterministic coin tossing then gives each symbol a small label from the
lowest bit in which it differs from its neighbour, and phrases begin where
labels peak.  Each phrase gets a name hashed from its symbols, and the names
are the next level's symbols.  Where a phrase begins depends on a few symbols
around it, so equal substrings have the same phrases inside, whatever comes
before them.

The fingerprint keeps, for each of 128 classes of names, 16 bits of the
smallest.  The share of classes in which two fingerprints agree estimates the
share of phrases that their texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import LAST_ID, bounded_slices, mixed

CLASSES = 128
#: Levels whose names are kept: phrases of about a word, and of a few words.
KEPT_LEVELS = (2, 3)
EMPTY = 0xFFFF
CHUNK_BYTES = 1 << 20

_ONE = np.uint64(1)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """2 * (lowest bit that differs from the symbol before) + that bit; a text's first symbol has one before that differs in bit 0."""
    differs = symbols[1:] ^ symbols[:-1]
    low = np.empty(len(symbols), np.uint8)
    low[1:] = np.bitwise_count((differs & (~differs + symbols.dtype.type(1))) - symbols.dtype.type(1))
    low[first] = 0
    return (low << 1) | ((symbols >> low.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)


def _parsed(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts, whose first symbols are at ``first``, and where their first phrases are."""
    opens = np.zeros(len(symbols), bool)
    opens[first] = True
    new = np.r_[True, symbols[1:] != symbols[:-1]] | opens
    if not new.all():
        at = np.flatnonzero(new)
        runs = np.diff(np.r_[at, len(symbols)]).astype(np.uint64)
        symbols, opens = symbols[at], opens[at]
        long = runs > 1
        symbols[long] = mixed(symbols[long] ^ mixed(runs[long]))
        first = np.flatnonzero(opens)
    labels = symbols
    for _ in range(3):
        labels = _toss(labels, first)
    peaks = np.zeros(len(symbols), bool)
    peaks[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    peaks[first - 1] = False  # what follows a text's last symbol is another text
    peaks |= opens
    at = np.flatnonzero(peaks)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(np.r_[at, len(symbols)]))
    names = mixed(np.add.reduceat(mixed(symbols) * _POWERS[place & 63], at))
    return names, np.searchsorted(at, first)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """A row of ``CLASSES`` 16-bit values for each text; all are EMPTY for a missing or empty text."""
    out = np.full((len(texts), CLASSES), EMPTY, np.uint16)
    full = [i for i, t in enumerate(texts) if t]
    if not full:
        return out
    sizes = np.array([len(texts[i]) for i in full])
    points = np.frombuffer("".join(texts[i] for i in full).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols, first = mixed(points.astype(np.uint64) + _ONE), np.r_[0, np.cumsum(sizes)[:-1]]
    for level in range(1, KEPT_LEVELS[-1] + 1):
        symbols, first = _parsed(symbols, first)
        if level in KEPT_LEVELS:
            text = np.repeat(np.array(full), np.diff(np.r_[first, len(symbols)]))
            cell = text * CLASSES + (symbols & np.uint64(CLASSES - 1)).astype(np.int64)
            value = np.minimum(symbols >> np.uint64(48), np.uint64(EMPTY - 1)).astype(np.uint16)
            np.minimum.at(out.reshape(-1), cell, value)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, 0 to 1, of each row of ``a`` and of ``b``; 1 for two empty texts."""
    either = (a != EMPTY) | (b != EMPTY)
    total = either.sum(axis=1)
    return np.where(total > 0, ((a == b) & either).sum(axis=1) / np.maximum(total, 1), 1.0)


def as_text(prints: np.ndarray) -> list[str]:
    """Each fingerprint as hexadecimal digits."""
    data = prints.astype(">u2").tobytes().hex()
    return [data[i : i + 4 * CLASSES] for i in range(0, len(data), 4 * CLASSES)]


def with_fingerprint(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the column fingerprint."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(as_text(fingerprints([t if isinstance(t, str) else None for t in texts])), dtype=object)

    return docs.withColumn("fingerprint", fingerprint(F.col(text_column)))


_COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with an edit of itself and with the next one of its range.

    Rows come by (range, key descending).  The last of a range is there only to
    follow the others: it belongs to the next range.
    """
    last: tuple | None = None
    for whole in batches:
        for batch in bounded_slices(whole, "text", CHUNK_BYTES):
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("range", "key", "text", "follows"))))
            rows = ([last] if last else []) + [(r, k, t or "", f) for r, k, t, f in rows]
            last = rows[-1]
            pairs = [i for i in range(len(rows) - 1) if rows[i][0] == rows[i + 1][0] and not rows[i][3]]
            if not pairs:
                continue
            texts = [r[2] for r in rows]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in pairs]
            own, changed, at = fingerprints(texts), fingerprints(edited), np.array(pairs)
            keys = np.array([rows[i][1] for i in pairs])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(keys, mask=keys == -LAST_ID - 1),
                "n_chars": [len(texts[i]) for i in pairs],
                "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                "fingerprint": as_text(own[at]),
                "edited_fingerprint": as_text(changed),
                "near_edited": pa.array(likeness(own[at], changed)),
                "near_next": pa.array(likeness(own[at], own[at + 1])),
            })


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints react to an edit: each document against itself with its second half replaced.

    The replacement is the beginning of the next document by descending id,
    that of the first for the last.  A missing text is empty; rows without an
    id come last, rows with equal ids in any order.

    Ranges of ids are sorted apart.  Each begins with an id that occurs, whose
    rows also go to the range before it, so no range waits for another.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-LAST_ID - 1))
    rows = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    shares = [i / parts for i in range(1, parts + 1)]
    cuts = rows.agg(F.percentile_approx("key", shares, 10_000).alias("cuts")).first()["cuts"] or []
    tops = sorted(set(cuts), reverse=True)
    if not tops:
        return docs.sparkSession.createDataFrame([], _COMPARED)
    bounds = F.array(*[F.lit(c).cast("long") for c in tops])
    own = F.size(F.filter(bounds, lambda c: c >= F.col("key"))) - 1
    before = F.when(F.array_contains(bounds, F.col("key")), F.pmod(own - 1, F.lit(len(tops))))
    places = F.filter(F.array(F.struct(own.alias("range"), F.lit(False).alias("follows")), F.struct(before.alias("range"), F.lit(True).alias("follows"))), lambda p: p["range"].isNotNull())
    dealt = rows.withColumn("place", F.explode(places)).select("place.*", "key", "text")
    ordered = dealt.repartition("range").sortWithinPartitions("range", "follows", F.desc("key"))
    return ordered.mapInArrow(_compared, _COMPARED)
