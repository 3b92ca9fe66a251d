"""Token ids of a corpus as compressed binary blocks, in the order of the documents' ids.

The coder is a static range asymmetric numeral system.  One frequency table,
counted over the whole corpus, serves all blocks.  A block holds whole
documents and interleaves many lanes, each a coder state of its own: lane k
codes the ids k, k + lanes, ..., so a block is coded by vector operations on
all lanes.  Every so many steps the encoder notes the states and its position,
from which a reader can start in the middle.  Blocks are independent and carry
checksums of their bytes and ids, so any task can read any of them.

Blocks are rows of a Parquet table.  Spark's committer makes the files appear
whole or not at all when tasks are retried, and any store that Spark writes
to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.tokens import default_tokenizer, encoder
from fundlake.llm.words import LAST_ID, bounded_slices

SCALE_BITS = 20
STATE_BITS = 31
LANES = 2048
#: Ids in a block, unless one document has more.
BLOCK_IDS = 1 << 20
#: Steps between two places at which reading can start.
STEPS_A_CHECKPOINT = 256

_BLOCK = "part_first long, part_ids long, block long, first_start long, doc_ids binary, lengths binary, n_ids long, states binary, words binary, checkpoints binary, bytes_crc32 long, ids_crc32 long"


class Frequencies:
    """Shares of all ids out of 2**SCALE_BITS, at least 1 for each id that occurs."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE_BITS
        shares = np.where(counts > 0, np.maximum(1, counts * (total / max(1, counts.sum()))), 0).astype(np.int64)
        over = int(shares.sum()) - total
        for i in np.argsort(-shares, kind="stable"):
            change = min(over, int(shares[i]) - 1) if over > 0 else over
            shares[i] -= change
            over -= change
            if not over:
                break
        self.shares = shares.astype(np.uint64)
        self.starts = (np.cumsum(shares) - shares).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[bytes, bytes, bytes]:
    """(last states, 32-bit words, checkpoints) of the ids.

    A state is in 2**31 to 2**63.  Coding runs from the last step to the first,
    so that reading runs forward and takes the words from the end.
    """
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, 1 << STATE_BITS, np.uint64)
    words, written, marks = [], 0, []
    for step in range(steps - 1, -1, -1):
        now = ids[step * LANES : (step + 1) * LANES]
        share, start, x = table.shares[now], table.starts[now], state[: len(now)]
        full = x >= share << np.uint64(STATE_BITS + 32 - SCALE_BITS)
        words.append(x[full].astype("<u4"))
        written += len(words[-1])
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // share
        state[: len(now)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * share) + start
        if step and step % STEPS_A_CHECKPOINT == 0:
            marks.append(np.concatenate([[step, written], state]).astype("<u8"))
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in words), b"".join(m.tobytes() for m in marks)


def decode_block(n_ids: int, states: bytes, words: bytes, checkpoints: bytes, table: Frequencies, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a block, read from the last checkpoint before them."""
    stop = n_ids if stop is None else min(stop, n_ids)
    stream, state, first = np.frombuffer(words, "<u4"), np.frombuffer(states, "<u8").astype(np.uint64), 0
    left = len(stream)
    for mark in np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 2):
        if first < mark[0] <= start // LANES:
            first, left, state = int(mark[0]), int(mark[1]), mark[2:].astype(np.uint64)
    out = np.empty(max(0, stop - first * LANES), np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for step in range(first, -(-stop // LANES)):
        n = min(LANES, n_ids - step * LANES)
        x = state[:n]
        slot = x & mask
        ids = table.symbols[slot]
        x = table.shares[ids] * (x >> np.uint64(SCALE_BITS)) + slot - table.starts[ids]
        low = x < np.uint64(1 << STATE_BITS)
        more = int(np.count_nonzero(low))
        x[low] = (x[low] << np.uint64(32)) | stream[left - more : left]
        left -= more
        state[:n] = x
        at = (step - first) * LANES
        out[at : at + n] = ids[: len(out) - at]
    return out[max(0, start - first * LANES) :]


def _encoded(path: str, end: int, kind: str):
    """Map (key, text) to (key, ids), the ids as whole numbers of the type ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_slices(whole, "text"):
                ids = [np.frombuffer(text, "<u4").astype(kind).tobytes() for text in encoder(path).ids(batch.column("text"), end)]
                yield pa.record_batch([batch.column("key"), pa.array(ids, pa.binary())], names=["key", "ids"])

    return run


def _counted(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["id", "n"])

    return run


def _id_counts(encoded: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in all texts."""
    counted = encoded.select("ids").mapInArrow(_counted(kind), "id long, n long")
    # at most one row for each id of the vocabulary reaches the driver
    rows = counted.groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


def _blocks(kind: str, counts: np.ndarray):
    """Encode one range of documents, which comes in order of their ids."""
    size = np.dtype(kind).itemsize

    def block(table: Frequencies, part_first: int, number: int, start: int, keys: list[int], texts: list[bytes]) -> dict:
        ids = np.frombuffer(b"".join(texts), kind).astype("<u4")
        states, words, checkpoints = encode_block(ids, table)
        return {
            "part_first": part_first, "part_ids": 0, "block": number, "first_start": start, "doc_ids": np.array(keys, "<i8").tobytes(),
            "lengths": np.array([len(t) // size for t in texts], "<i8").tobytes(), "n_ids": len(ids), "states": states, "words": words,
            "checkpoints": checkpoints, "bytes_crc32": zlib.crc32(words), "ids_crc32": zlib.crc32(ids.tobytes()),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies(counts)
        part_first, number, start, held, keys, texts = None, 0, 0, 0, [], []
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                part_first = key if part_first is None else part_first
                if keys and held + len(ids) // size > BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([block(table, part_first, number, start, keys, texts)])
                    number, start, held, keys, texts = number + 1, start + held, 0, [], []
                keys.append(key)
                texts.append(ids)
                held += len(ids) // size
        if keys:
            yield pa.RecordBatch.from_pylist([block(table, part_first, number, start, keys, texts) | {"part_ids": start + held}])

    return run


def write_token_files(docs: DataFrame, path: str, end: int = 2, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text, ``end`` after each, to ``path``/blocks, and the frequencies to ``path``/frequencies.

    Documents come in ascending order of their ids; those without an id last,
    and a missing text has only the end id.  ``path`` must not exist.
    """
    spark, tokenizer = docs.sparkSession, tokenizer or default_tokenizer()
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("key"), F.col(text_column).alias("text"))
    kind = "<u2" if max(end + 1, encoder(tokenizer).known.tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
    encoded = rows.mapInArrow(_encoded(tokenizer, end, kind), "key long, ids binary").checkpoint()
    counts = _id_counts(encoded, kind)
    table = pa.table({"id": np.flatnonzero(counts), "n": counts[counts > 0]})
    spark.createDataFrame(table.to_pandas(), "id long, n long").coalesce(1).write.parquet(f"{path}/frequencies")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.repartitionByRange(parts, "key").sortWithinPartitions("key")
    ordered.mapInArrow(_blocks(kind, counts), _BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    """Counts by id, as written."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


def _documents(counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies(counts)
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["words"]) != row["bytes_crc32"]:
                    raise ValueError(f"block {row['block']} after document {row['part_first']} is damaged")
                ids = decode_block(row["n_ids"], row["states"], row["words"], row["checkpoints"], table).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"block {row['block']} after document {row['part_first']} gives other ids than were written")
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                keys = np.frombuffer(row["doc_ids"], "<i8")
                texts = [ids[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                names = {"doc_id": pa.array(keys, mask=keys == LAST_ID), "start": ends - lengths + row["first_start"] + row["before"], "n_tokens": lengths, "ids": pa.array(texts, pa.binary())}
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in names.items()})

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ids are little-endian 32-bit integers, start counts those before."""
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part_first").agg(F.sum("part_ids").alias("part_total"))
    before = F.coalesce(F.sum("part_total").over(Window.orderBy("part_first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part_first", before.alias("before"))
    placed = blocks.join(F.broadcast(offsets), "part_first")
    return placed.mapInArrow(_documents(read_frequencies(spark, path)), "doc_id long, start long, n_tokens long, ids binary")
