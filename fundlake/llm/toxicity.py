"""Toxicity of texts by a weighted lexicon.

Texts and lexicon are folded alike: lower case, letters of other scripts and
digits that stand in for Latin letters replaced by these, punctuation as word
breaks.  An Aho-Corasick automaton finds the lexicon's terms in one pass.  A term
matches the beginning of a word, or a whole word if it ends with a space; where
several begin at one place the longest counts.  Exception phrases are terms of
weight 0, and so silence the terms in them.  The weights found, set against the
length of the text, give the score.

Terms, weights, exception phrases and scale are learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import bounded_slices

#: Letters of other scripts and signs that are read as the Latin letter after the colon.
LOOKALIKES = """
a:@4аαɑ b:ЬвВβ c:сϲ d:ԁ e:3еє g:ɡ h:һн i:1іιı j:ј k:кκ l:ӏ m:м n:ո o:0оο p:рρ q:ԛ r:г s:5$ѕ t:7тτ u:υս v:νѵ w:ԝω x:хχ y:уγ z:ᴢ
"""
#: Letters of the beginnings that can be terms; whole words can have any number.
TERM_LETTERS = range(4, 9)
#: Twice the log likelihood ratio that a term must have; chance alone reaches it once in 10,000 times.
LEAST_EVIDENCE = 15.1

_PAIRS = pa.schema([("pair", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())])


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {ord(c): " " for c in "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~\t\n\v\f\r"}
    table |= {0xFF21 + i + 32 * small: chr(97 + i) for i in range(26) for small in (0, 1)}
    table |= {c: None for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}
    for entry in LOOKALIKES.split():
        table |= {ord(c): entry[0] for c in entry[2:]}
    return table


FOLD = _fold_table()


def fold(text: str) -> str:
    """The text with letters as the lexicon has them, and spaces between words."""
    return " " + text.lower().translate(FOLD)


def _spaced(words: list[str]) -> str:
    """Words with a space before and after each, so that one match doesn't take the next word's beginning."""
    return " " + "  ".join(words) + " "


@dataclass(frozen=True)
class ToxicityModel:
    """Folded terms with their weights (0 for exceptions), and the scale of the score."""

    weights: dict[str, float]
    scale: tuple[float, ...] = (-3.0, 1.0, 1.0)
    exceptions: tuple[str, ...] = ()

    def __hash__(self) -> int:
        return hash((tuple(self.weights.items()), self.scale, self.exceptions))


@lru_cache(2)
def automaton_of(model: ToxicityModel) -> ahocorasick.Automaton:
    """The model's terms and exceptions, each at the beginning of a word."""
    found = ahocorasick.Automaton()
    for term, weight in model.weights.items():
        found.add_word(" " + term, weight)
    for phrase in model.exceptions:
        found.add_word(_spaced(fold(phrase).split())[:-1], 0.0)
    if len(found):
        found.make_automaton()
    return found


def _evidence(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """Weight found for each hundred words, and its sum, both as logarithms."""
    if not text or not len(automaton):
        return 0.0, 0.0
    words = fold(text).split()
    total = sum(weight for _, weight in automaton.iter_long(_spaced(words)))
    return math.log1p(100 * total / max(len(words), 1)), math.log1p(total)


def score(model: ToxicityModel, automaton: ahocorasick.Automaton, text: str | None) -> float:
    """0 to 1; higher for texts likelier to be toxic."""
    rate, total = _evidence(automaton, text)
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, model.scale[0] + model.scale[1] * rate + model.scale[2] * total))))


def _scores(model: ToxicityModel, columns: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(model)
        for whole in batches:
            for batch in bounded_slices(whole, "text"):
                x = np.array([_evidence(automaton, t) for t in batch.column("text").to_pylist()])
                out = {c: batch.column(c) for c in columns}
                out["score"] = 1 / (1 + np.exp(-np.clip(model.scale[0] + x @ np.array(model.scale[1:]), -30, 30)))
                out["rate"], out["total"] = x[:, 0], x[:, 1]
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in out.items()})

    return run


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label with each word, ending with a space, and with each beginning of a word."""
    for whole in batches:
        for batch in bounded_slices(whole, "text"):
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(fold(text or "").split())
                counts[label].update({w[:k] for w in words for k in TERM_LETTERS if k <= len(w)} | {w + " " for w in words})
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def _pair_counts(lexicon: ToxicityModel):
    """Documents of either label with each pair of neighbouring words of which one has a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(lexicon)
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = fold(text or "").split()
                hit = {w for w in set(words) if any(weight for _, weight in automaton.iter_long(_spaced([w])))}
                counts[label].update({f"{a} {b}" for a, b in zip(words, words[1:]) if a in hit or b in hit})
            pairs = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"pair": pairs, "clean": [counts[0][p] for p in pairs], "toxic": [counts[1][p] for p in pairs]}, _PAIRS)

    return run


def _harmless_phrases(texts: DataFrame, lexicon: ToxicityModel, n_clean: int, n_toxic: int, least_documents: int) -> tuple[str, ...]:
    """Pairs of words that hold a term, but are no more frequent in toxic documents than in others."""
    pairs = texts.mapInArrow(_pair_counts(lexicon), "pair string, clean long, toxic long")
    counted = pairs.groupBy("pair").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    harmless = counted.where((F.col("clean") >= least_documents) & (F.col("toxic") * n_clean <= F.col("clean") * n_toxic))
    return tuple(sorted(row["pair"] for row in harmless.select("pair").collect()))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the constant first."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _evidence_for(clean: int, toxic: int, n_clean: int, n_toxic: int) -> float:
    """Twice the log likelihood ratio of so many documents of either kind against the same share of both."""
    share = n_toxic / (n_clean + n_toxic)
    return 2 * sum(n * math.log(n / ((clean + toxic) * p)) for n, p in ((clean, 1 - share), (toxic, share)) if n)


def _lexicon(rows: Sequence[tuple[str, int, int]], n_clean: int, n_toxic: int, least_documents: int, least_odds: float) -> dict[str, float]:
    """Terms with their log odds of being in a toxic document.

    A term needs ``least_documents`` toxic ones and more than chance.
    A longer term stays only where it says something else than the term it
    begins with: clearly more, or, as an exception of weight 0, nothing.
    """
    odds = {t: math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1)) for t, clean, toxic in rows}
    sure = {t for t, clean, toxic in rows if toxic >= least_documents and _evidence_for(clean, toxic, n_clean, n_toxic) >= LEAST_EVIDENCE}
    kept: dict[str, float] = {}
    for term in sorted(odds, key=lambda t: (len(t), t)):
        shorter = next((term[:k] for k in range(len(term) - 1, 0, -1) if term[:k] in kept), None)
        if shorter is None and term in sure and odds[term] >= least_odds:
            kept[term] = odds[term]
        elif shorter is not None and kept[shorter] and term in sure and odds[term] > kept[shorter] + 1.5:
            kept[term] = odds[term]
        elif shorter is not None and kept[shorter] and odds[term] <= 0:
            kept[term] = 0.0
    return kept


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, least_documents: int = 4, least_odds: float = 2.0,
                   exceptions: Sequence[str] = (), id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """A model from at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    Two thirds of them give the terms, each found in ``least_documents`` toxic
    ones and too seldom in others for chance, however small its share of all
    toxic documents; copies of one text count once.  Pairs of words that have a
    term, but are in ``least_documents`` clean documents and no more frequent in
    toxic ones, become exceptions beside the given ``exceptions``.  The rest
    give the scale.  Labels other than 0 and 1 and rows without an id are left
    out.  Without labelled documents of both kinds the lexicon is
    empty and every text scores alike.
    """
    label = F.col(label_column).cast("int")
    chosen = (
        labels.where(label.isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), label.alias("label"), F.xxhash64(id_column, F.lit("toxicity")).alias("draw"))
        .orderBy("draw", "id").limit(max_documents)
    )
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").checkpoint()
    part = F.pmod("draw", F.lit(3))
    texts = sample.where(part > 0).select("text", "label").distinct().checkpoint()
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, exceptions=tuple(exceptions))
    terms = (
        texts.mapInArrow(_term_counts, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= least_documents)
    )
    stems = terms.where((F.col("toxic") >= least_documents) & (F.col("toxic") / sizes[1] > F.col("clean") / sizes[0] * math.exp(least_odds - 1)))
    starts = sorted({r[0] for r in stems.select(F.substring("term", 1, TERM_LETTERS[0])).distinct().collect()})
    rows = [tuple(r) for r in terms.where(F.substring("term", 1, TERM_LETTERS[0]).isin(starts)).collect()]
    lexicon = ToxicityModel(_lexicon(rows, sizes[0], sizes[1], least_documents, least_odds))
    learned = _harmless_phrases(texts, lexicon, sizes[0], sizes[1], least_documents) if lexicon.weights else ()
    first = ToxicityModel(lexicon.weights, exceptions=(*exceptions, *learned))
    seen = sample.where(part == 0).select("text", F.col("label").cast("double").alias("label"))
    seen = seen.mapInArrow(_scores(first, ("label",)), "label double, score double, rate double, total double").toPandas()
    if seen["label"].nunique() < 2:
        return first
    scale = _logistic(seen[["rate", "total"]].to_numpy(), seen["label"].to_numpy())
    return ToxicityModel(first.weights, tuple(scale.tolist()), first.exceptions)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every row; score is 0 to 1, and the same low value for all texts without a term, missing ones included."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(_scores(model, ("id",)), f"id {kind}, score double, rate double, total double").select("id", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; texts are scored where they are read, without a join."""

    @F.pandas_udf("boolean")
    def is_toxic(texts: pd.Series) -> pd.Series:
        automaton = automaton_of(model)
        return pd.Series([score(model, automaton, t) >= threshold for t in texts], dtype=bool)

    return docs.where(~is_toxic(F.col(text_column)))


def learned_from(id_column: str = "doc_id", folds: int = 5) -> Column:
    """True for the ids whose labels may be learned from: CRC-32 of the id as text not divisible by ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds != 0
