"""Tell the language of texts by word pieces, over all ways to cut a word into them.

Each language gives every piece of a fixed public vocabulary a probability.  A
word's probability is the sum, over all its segmentations into pieces, of the
product of their probabilities.  A forward pass over the letters computes it
without listing segmentations; the backward pass gives the expected number of
times each piece was used, from which the probabilities are learned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import bounded_slices

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Documents of each language that probabilities are learned from, about.
TRAINING_DOCS = 500
LEARNING_STEPS = 3
#: Uses of every piece that each language is given before counting.
SMOOTHING = 0.1
UNKNOWN = "und"
#: Words whose scores a task keeps; they are forgotten all at once when there are more.
CACHED = 1_000_000

_START = "▁"
_NO_WORD = r"[^\p{L}\p{M}]+"
_SHARES = 1 << 20


def default_vocabulary() -> str:
    """The word piece file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@dataclass
class Lattice:
    """All places of pieces in some words; a word of n letters has n + 2 nodes, one after each letter and its start."""

    pieces: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def _sums(self, logs: np.ndarray, sources: np.ndarray, targets: np.ndarray, origin: np.ndarray, away: np.ndarray) -> np.ndarray:
        """For each node the log of the summed probability of all paths from ``origin``; ``away`` is the nodes' distance from it."""
        out = np.full((self.last[-1] + 1, logs.shape[1]), -np.inf)
        out[origin] = 0
        steps = away[targets]
        # edges come sorted by target already; a stable sort keeps that order within a step
        order = np.argsort(steps.astype(np.uint16) if steps.max(initial=0) < 1 << 16 else steps, kind="stable")
        targets, sources, steps, pieces = targets[order], sources[order], steps[order], self.pieces[order]
        edges = np.flatnonzero(np.r_[True, steps[1:] != steps[:-1], True])
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            node = targets[lo:hi]
            new = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            paths = np.take(out, sources[lo:hi], axis=0)
            paths += np.take(logs, pieces[lo:hi], axis=0)
            out[node[new]] = np.logaddexp.reduceat(paths, new, axis=0)
        return out

    def forward(self, logs: np.ndarray) -> np.ndarray:
        """Log probability of reaching each node, given those of all pieces by language."""
        sizes = self.last - self.first + 1
        return self._sums(logs, self.begins, self.ends, self.first, np.arange(self.last[-1] + 1) - np.repeat(self.first, sizes))

    def backward(self, logs: np.ndarray) -> np.ndarray:
        """Log probability of getting from each node to the end of its word."""
        sizes = self.last - self.first + 1
        order = np.argsort(self.begins, kind="stable")
        turned = Lattice(self.pieces[order], self.begins[order], self.ends[order], self.first, self.last)
        return turned._sums(logs, turned.ends, turned.begins, self.last, np.repeat(self.last, sizes) - np.arange(self.last[-1] + 1))


class Vocabulary:
    """The pieces of a SentencePiece file; any letter that is no piece counts as the same unknown one."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self.automaton = ahocorasick.Automaton()
        for number in range(self.size):
            piece = model.id_to_piece(number)
            if not (model.is_control(number) or model.is_unknown(number) or model.is_byte(number) or _START in piece[1:]):
                self.automaton.add_word(piece, (number << 16) + len(piece))
        self.automaton.make_automaton()

    def lattice(self, words: list[str]) -> Lattice:
        """Pieces of all words, each of which begins with the mark of a word's start."""
        text = _START + _START.join(words)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        last_letter, pieces, lengths = found[:, 0], found[:, 1] >> 16, found[:, 1] & 0xFFFF
        single = np.zeros(len(text), bool)
        single[last_letter[lengths == 1]] = True
        missing = np.flatnonzero(~single)
        last_letter, pieces = np.r_[last_letter, missing], np.r_[pieces, np.full(len(missing), self.unknown)]
        lengths = np.r_[lengths, np.ones(len(missing), np.int64)]
        if len(missing):
            order = np.argsort(last_letter, kind="stable")
            last_letter, pieces, lengths = last_letter[order], pieces[order], lengths[order]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word = np.repeat(np.arange(len(words)), sizes)[last_letter]
        ends = last_letter + word + 1  # every word before has one node more than letters
        last = np.cumsum(sizes + 1) - 1
        return Lattice(pieces, ends - lengths, ends, last - sizes, last)


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for each file and process."""
    return Vocabulary(path)


@dataclass
class LanguageModel:
    """Languages, and the log probability of each piece (rows) in each of them (columns)."""

    languages: list[str]
    logs: np.ndarray
    path: str


def _words(texts: pa.Array) -> pa.ListArray:
    """Runs of letters in lower case; an empty string may stand at either end."""
    return pc.split_pattern_regex(pc.fill_null(pc.utf8_lower(texts), ""), _NO_WORD)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in bounded_slices(whole, "text"):
            words = _words(batch.column("text"))
            table = pa.table({"language": batch.column("language").take(pc.list_parent_indices(words)), "word": words.flatten()})
            yield from table.group_by(["language", "word"]).aggregate([([], "count_all")]).rename_columns(["language", "word", "n"]).to_batches()


def _expected_uses(model: LanguageModel):
    """How often each piece is expected in the words of one partition, by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(model.logs.shape)
        for batch in batches:
            lattice = vocabulary(model.path).lattice(batch.column("word").to_pylist())
            language = batch.column("language").to_numpy()
            forward, backward = lattice.forward(model.logs), lattice.backward(model.logs)
            word = np.searchsorted(lattice.last, lattice.ends)
            at = language[word]
            share = forward[lattice.begins, at] + model.logs[lattice.pieces, at] + backward[lattice.ends, at] - forward[lattice.last[word], at]
            np.add.at(uses, (lattice.pieces, at), np.exp(share) * batch.column("n").to_numpy()[word])
        piece, language = np.nonzero(uses)
        yield pa.record_batch([pa.array(piece), pa.array(language), pa.array(uses[piece, language])], names=["piece", "language", "uses"])

    return run


def _sampled(docs: DataFrame, text: str, language: str, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language (all, if it has fewer), chosen by a hash of the text."""
    rows = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"))
    sizes = rows.groupBy("language").count()
    share = F.pmod(F.xxhash64("text"), F.lit(_SHARES))
    return rows.join(F.broadcast(sizes), "language").where(share * F.col("count") < per_language * _SHARES).select("text", "language")


def learn_languages(
    docs: DataFrame, vocabulary_path: str | None = None, text_column: str = "text", language_column: str = "lang", per_language: int = TRAINING_DOCS
) -> LanguageModel:
    """Piece probabilities of every language that ``docs`` names.

    They are learned from about ``per_language`` documents of each language.
    Rows without a text or a language teach nothing.
    """
    path = vocabulary_path or default_vocabulary()
    sample = _sampled(docs, text_column, language_column, per_language)
    counted = sample.mapInArrow(_counted_words, "language string, word string, n long").where("word != ''")
    words = counted.groupBy("language", "word").agg(F.sum("n").alias("n")).checkpoint()
    languages = sorted(row["language"] for row in words.select("language").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(languages)), "number int, language string")
    numbered = words.join(F.broadcast(numbers), "language").select(F.col("number").alias("language"), "word", "n")
    size = vocabulary(path).size
    model = LanguageModel(languages, np.full((size, len(languages)), -np.log(size)), path)
    for _ in range(LEARNING_STEPS if languages else 0):
        parts = numbered.mapInArrow(_expected_uses(model), "piece long, language long, uses double")
        # at most one row for each piece and language reaches the driver
        found = parts.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(model.logs.shape, SMOOTHING)
        uses[found["piece"], found["language"]] += found["uses"]
        model = LanguageModel(languages, np.log(uses / uses.sum(axis=0)), path)
    return model


class _WordScores:
    """Log probability of words in every language, kept by word."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.places) > CACHED:
            self._forget()
        new = [w for w in words if w not in self.places]
        if new:
            lattice = vocabulary(self.model.path).lattice(new)
            self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, lattice.forward(self.model.logs)[lattice.last]])
        return self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]


def _told(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(model)
        names = pa.array([*model.languages, UNKNOWN])
        for whole in batches:
            for batch in bounded_slices(whole, "text"):
                words = _words(batch.column("text"))
                coded = words.flatten().dictionary_encode()
                by_word = scores.of(coded.dictionary.to_pylist())
                by_word[pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)] = 0
                sums = np.zeros((batch.num_rows, len(model.languages)))
                text = pc.list_parent_indices(words).to_numpy()
                at = coded.indices.to_numpy()
                for k in range(len(model.languages)):
                    sums[:, k] = np.bincount(text, by_word[at, k], batch.num_rows)
                has_letter = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best = np.where(has_letter, sums.argmax(axis=1), len(model.languages))
                share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.record_batch([batch.column("id"), names.take(pa.array(best)), pa.array(np.where(has_letter, share, 0.0))], names=["id", "language", "score"])

    return run


def tell_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, language, score) of every row; the score is the language's probability given the text.

    All languages count as equally frequent; of equally likely ones the first
    by name wins.  A text that is missing or has no letter gets ``und`` and
    score 0, and so does every text if the model knows no language.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if not model.languages:
        return rows.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_told(model), f"id {id_type}, language string, score double")
