"""Score texts with a smoothed bigram model kept in Elias-Fano tries.

A trie has two levels: words, and for each word the words that came before it.
Sorted keys, and the pointers from a word to its predecessors, are monotone
lists in Elias-Fano form, a few bits an entry; logarithms of the pairs' counts
are quantised to 16 bits beside them.  The levels lie in a memory-mapped file.
A predecessor is looked up relative to its word, by successor search in the
part of the list that the pointers give.

The model: p(w | v) = (c(vw) + m(v) p(w)) / (c(v) + m(v)), where p(w) discounts
seen words to leave room for unseen ones, and m(v) grows with the variety of
words that follow v.

Texts are scored a block at a time.  A block sends each of its distinct pairs
once to the shard that holds the word's trie, with the times it was learned
there, and gets back c(w) and c(vw).  The block's own tokens wait as numbers of
pairs, so a text's sums are made in one place.  Words frequent enough to crowd
a shard are spread by predecessor.

Words are told apart by 64-bit hashes, predecessors of one word by 32 bits.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words as W

#: Words with more than this share of all tokens are spread over the shards, which all know their counts.
SPREAD_SHARE = 1 / 2000
#: Bytes of text for each shard.
SHARD_BYTES = 16 << 20
#: Pairs that a shard looks up at a time.
PIECE_PAIRS = 1 << 18
DISCOUNT = 0.75
LEAST_VARIETY = 4.0
END, BEGIN = np.uint64(0x5E2D58D8B3BCDF1A), np.uint64(0x2545F4914F6CDD1D)


def _mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that goes with it."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class MonotoneList:
    """Ascending 64-bit values in Elias-Fano form: low bytes as they are, high parts as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.low_bytes = min(7, -(-max(0, (top // max(1, self.size)).bit_length() - 1) // 8))
        shift = np.uint64(8 * self.low_bytes)
        self.low = _mapped(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]))
        high = (values >> shift).astype(np.int64)
        self.parts = int(high[-1]) + 1 if self.size else 0
        bits = np.zeros(-(-(self.size + self.parts + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.bits = _mapped(np.packbits(bits, bitorder="little").view("<u8"))
        ones = np.r_[0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)]
        self.ones = _mapped(ones)
        self.zeros = _mapped(np.arange(len(ones)) * 64 - ones)

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Where the bits number ``k`` of either kind are."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, k, side="right") - 1
        left, bits, place = k - before[word], self.bits[word], np.zeros(len(k), np.uint64)
        bits = bits if ones else ~bits
        for width in (32, 16, 8, 4, 2, 1):
            there = np.bitwise_count((bits >> place) & np.uint64((1 << width) - 1))
            on = left >= there
            left = left - there * on
            place += on * np.uint64(width)
        return word * 64 + place.astype(np.int64)

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, : self.low_bytes] = self.low[at]
        return out.view("<u8").ravel()

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = (self._select(at, True) - at).astype(np.uint64)
        return (high << np.uint64(8 * self.low_bytes)) | self._low(at)

    def successor(self, values: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | None = None) -> np.ndarray:
        """Index of the first entry from ``first`` to ``last`` that isn't smaller than each value, or ``last``."""
        last = np.full(len(values), self.size) if last is None else last
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        inside = np.minimum(high, max(0, self.parts - 1))
        low_end = self._select(np.maximum(inside - 1, 0), False) - np.maximum(inside - 1, 0)
        a = np.where(high >= self.parts, self.size, np.where(inside > 0, low_end, 0))
        b = np.where(high >= self.parts, self.size, self._select(inside, False) - inside)
        a, b = np.clip(a, first, last), np.clip(b, first, last)
        low = values & np.uint64((1 << (8 * self.low_bytes)) - 1)
        while (open_ := np.flatnonzero(a < b)).size:
            middle = (a[open_] + b[open_]) // 2
            less = self._low(middle) < low[open_]
            a[open_] = np.where(less, middle + 1, a[open_])
            b[open_] = np.where(less, b[open_], middle)
        return a


class Quantised:
    """Numbers in steps of a 65535th of their range."""

    def __init__(self, values: np.ndarray):
        self.least = float(values.min()) if len(values) else 0.0
        self.step = (float(values.max()) - self.least) / 65535 if len(values) else 0.0
        self.codes = _mapped(np.round((values - self.least) / (self.step or 1)).astype(np.uint16))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.least + self.step * self.codes[at]


@dataclass(frozen=True)
class Corpus:
    """What all shards know of the texts learned from: tokens, distinct tokens, and the words that are spread, ascending."""

    tokens: int
    distinct: int
    spread: np.ndarray
    counts: np.ndarray

    @property
    def growth(self) -> float:
        return math.log(max(2, self.distinct)) / math.log(max(3, self.tokens))

    def variety(self, counts: np.ndarray) -> np.ndarray:
        """m(v) by the word's count: as many words as the corpus has among so many tokens."""
        return np.maximum(LEAST_VARIETY, counts.astype(float) ** self.growth)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """p(w) by the word's count; 0 stands for all unseen words together."""
        return np.where(counts > 0, counts - DISCOUNT, DISCOUNT * self.distinct) / max(1, self.tokens)


class Trie:
    """Words with their counts, and their predecessors with the logarithm of each pair's count."""

    def __init__(self, words: np.ndarray, before: np.ndarray, times: np.ndarray):
        """Each distinct pair once, ascending, with its count."""
        new_word = np.r_[True, words[1:] != words[:-1]][: len(words)]
        rank = np.cumsum(new_word) - 1
        self.words, self.counts = MonotoneList(words[new_word]), _mapped(np.bincount(rank, times).astype(np.int64))
        self.pointers = MonotoneList(np.r_[np.flatnonzero(new_word), len(rank)].astype(np.uint64))
        self.before = MonotoneList((rank.astype(np.uint64) << np.uint64(32)) | before.astype(np.uint64))
        self.times = Quantised(np.log10(times))

    def find(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count of each word, count of each pair), 0 for what was never learned."""
        counts, times = np.zeros((2, len(words)), np.int64)
        if not self.words.size:
            return counts, times
        rank = self.words.successor(words)
        known = np.flatnonzero(rank < self.words.size)
        known = known[self.words[rank[known]] == words[known]]
        rank = rank[known]
        counts[known] = self.counts[rank]
        first, last = self.pointers[rank].astype(np.int64), self.pointers[rank + 1].astype(np.int64)
        wanted = (rank.astype(np.uint64) << np.uint64(32)) | before[known].astype(np.uint64)
        at = self.before.successor(wanted, first, last)
        there = np.flatnonzero(at < last)
        there = there[self.before[at[there]] == wanted[there]]
        times[known[there]] = np.round(10 ** self.times[at[there]])
        return counts, times


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, token, token before) of all texts, A-Z lower-cased, each with an end."""
    words = W.split_words([t.lower() if t else t for t in W.as_bytes(batch.column("text"))])
    ends = np.cumsum(words.counts)
    tokens = np.insert(words.hashes(), ends, END)
    rows = np.repeat(np.arange(len(ends)), words.counts + 1)
    before = np.r_[BEGIN, tokens[:-1]]
    before[np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])] = BEGIN
    return rows, tokens, before


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in W.bounded_slices(whole, "text"):
            tokens, counts = np.unique(_tokens(batch)[1], return_counts=True)
            yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(counts)], names=["token", "n"])


def count_corpus(texts: DataFrame) -> Corpus:
    """Counts over all rows of ``texts`` (text)."""
    counted = texts.mapInArrow(_counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).checkpoint()
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    rows = counted.where(F.col("n") > tokens * SPREAD_SHARE).collect()
    spread = np.array([r["token"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(spread)
    return Corpus(tokens, distinct, spread[order], np.array([r["n"] for r in rows], np.int64)[order])


def _pack(*columns: np.ndarray) -> bytes:
    sizes = np.array([c.nbytes for c in columns], np.int64)
    return zstandard.compress(b"".join([sizes.tobytes(), *[c.tobytes() for c in columns]]), 1)


def _unpack(packed: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns that ``_pack`` was given, by their types."""
    data = zstandard.decompress(packed)
    sizes = np.frombuffer(data, np.int64, len(kinds))
    starts = sizes.nbytes + np.cumsum(sizes) - sizes
    return [np.frombuffer(data, k, n // np.dtype(k).itemsize, a) for k, n, a in zip(kinds, sizes.tolist(), starts.tolist())]


_PARTS = "shard int, block long, asks boolean, data binary"
_PARTS_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("asks", pa.bool_()), ("data", pa.binary())])


def _dealt(corpus: Corpus, shards: int):
    """Send each block's distinct pairs to their shards, and with them its texts as numbers of pairs."""

    def parts(batch: pa.RecordBatch) -> tuple[list[int], list[bytes]]:
        rows, tokens, before = _tokens(batch)
        docs, learn = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "learn"))
        distinct, word = np.unique(tokens, return_inverse=True)
        pairs, pair = np.unique((word.astype(np.uint64) << np.uint64(32)) | before.astype(np.uint32), return_inverse=True)
        word, before = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
        key = np.where(np.isin(distinct, corpus.spread)[word], W.mixed(distinct[word] ^ before), distinct[word])
        shard = ((key >> np.uint64(16)) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        times = np.bincount(pair, learn[rows], minlength=len(pairs)).astype(np.uint32)[order]
        shard, word, before = shard[order], word[order], before[order]
        edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
        ids, packed = [-1], [_pack(docs, learn, np.bincount(rows, minlength=len(docs)), place[pair])]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            first = np.flatnonzero(np.r_[True, word[a + 1 : b] != word[a : b - 1]])
            ids.append(int(shard[a]))
            packed.append(_pack(distinct[word[a + first]], np.diff(np.r_[first, b - a]).astype(np.uint32), before[a:b], times[a:b]))
        return ids, packed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in W.bounded_slices(whole, "text"):
                ids, packed = parts(batch)
                asks = [i >= 0 for i in ids]
                ids[0] = (block + (block >> 32)) % shards  # the texts pass through any shard
                yield pa.record_batch([pa.array(ids, pa.int32()), pa.array([block] * len(ids), pa.int64()), pa.array(asks), pa.array(packed, pa.binary())], schema=_PARTS_ARROW)
                block += 1

    return run


def _distinct_pairs(words: np.ndarray, before: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair once, ascending, with its times added up."""
    order = np.lexsort((before, words))
    words, before = words[order], before[order]
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (before[1:] != before[:-1])][: len(words)])
    return words[first], before[first], np.add.reduceat(times[order], first, dtype=np.int64) if len(first) else times[:0]


def _looked_up(corpus: Corpus):
    """Build one shard's trie from what its blocks learned, and answer each block with the counts of its words and pairs."""

    def run(shard: pa.Table) -> pa.Table:
        texts, asked = shard.filter(pc.invert(shard["asks"])), shard.filter(shard["asks"])
        if not asked.num_rows:
            return texts
        parts = [_unpack(p.as_buffer(), np.uint64, np.uint32, np.uint32, np.uint32) for p in asked["data"]]
        ends = np.cumsum([len(p[2]) for p in parts]).tolist()
        words, n, before, times = (np.concatenate(c) for c in zip(*parts))
        del parts
        words, on = np.repeat(words, n), times > 0
        trie = Trie(*_distinct_pairs(words[on], before[on], times[on]))
        found = [trie.find(words[a : a + PIECE_PAIRS], before[a : a + PIECE_PAIRS]) for a in range(0, len(words), PIECE_PAIRS)]
        counts, times = (np.concatenate(c) for c in zip(*found))
        if len(corpus.spread):
            # this shard holds only some of a spread word's predecessors
            at = np.minimum(np.searchsorted(corpus.spread, words), len(corpus.spread) - 1)
            counts = np.where(corpus.spread[at] == words, corpus.counts[at], counts)
        answers = [_pack(counts[a:b], times[a:b]) for a, b in zip([0, *ends], ends)]
        return pa.concat_tables([texts, asked.set_column(3, "data", pa.array(answers, pa.binary()))])

    return run


_SCORES = "doc long, held_out boolean, tokens long, known long, base double, score double"


def _scored(corpus: Corpus):
    """Score the texts of one block, once the counts of all its pairs are there."""

    def run(block: pa.Table) -> pa.Table:
        order = pc.sort_indices(block, [("asks", "ascending"), ("shard", "ascending")])
        texts, *answers = (p.as_buffer() for p in block["data"].take(order))
        docs, learn, sizes, pair = _unpack(texts, np.int64, np.bool_, np.int64, np.uint32)
        counts, times = (np.concatenate(c)[pair] for c in zip(*[_unpack(a, np.int64, np.int64) for a in answers]))
        ends = np.cumsum(sizes)
        # every text begins once, so its beginning counts as its end does
        before = np.r_[counts[-1], counts[:-1]]
        before[ends - sizes] = counts[-1]
        variety = corpus.variety(before)
        score = np.log10(times + variety * corpus.share(counts)) - np.log10(before + variety)
        sums = [np.add.reduceat(values, ends - sizes) for values in ((counts > 0).astype(np.int64), np.log10(counts + 1.0), score)]
        return pa.table(dict(zip(("doc", "held_out", "tokens", "known", "base", "score"), (docs, ~learn, sizes, *sums))))

    return run


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Score every row under a model of the rows where ``learn`` is true.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are words, A-Z lower-cased, and one end for each text; a missing text
    has only its end.  base_score sums log10((c + 1) / (N + V + 1)), the score is
    the model's log10 probability.  A row without an id is held out.  The texts'
    size sets the number of shards, one for each ``shard_bytes``.
    """
    held_in = F.coalesce(learn, F.lit(False)) & F.col(id_column).isNotNull()
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(W.LAST_ID)).alias("doc"), held_in.alias("learn"), F.col(text_column).alias("text"))
    corpus = count_corpus(rows.where("learn").select("text"))
    shards = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    dealt = rows.mapInArrow(_dealt(corpus, shards), _PARTS).repartition(shards, "shard")
    each = dealt.groupBy("shard").applyInArrow(_looked_up(corpus), _PARTS).groupBy("block").applyInArrow(_scored(corpus), _SCORES)
    size = math.log10(corpus.tokens + corpus.distinct + 1)
    return each.select(
        F.when(F.col("doc") != W.LAST_ID, F.col("doc")).alias("id"), "held_out", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("tokens") * size).alias("base_score"), "score",
    )
