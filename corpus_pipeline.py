"""Clean, deduplicate, mix and pack a corpus for language-model training.

``STAGES`` lists the steps.  Each takes (spark, documents, folder of tables)
and returns a DataFrame, which is written as Parquet and read again for the
next one.  All but the last return the columns of ``documents``.

    from corpus_pipeline import run
    run(spark, "/data/corpus").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import mixing, packing, passages, simhash, toxicity
from fundlake.session import new_run_dir
from fundlake.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon learned from the labels doesn't call toxic."""
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").where(toxicity.learned_from()))
    return toxicity.drop_toxic(docs, model).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return simhash.first_of_each_group(docs).select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    cut = passages.remove_repeated_passages(docs)
    some_left = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    text = F.col("kept_text")
    return cut.where(some_left).withColumns({"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("n_chars")).cast("long")}).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and those of small sources up to twice."""
    return mixing.mix_sources(docs, max_repeats=2).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all tokens in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the tables between them stay in the shared checkpoint folder."""
    docs, work = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
