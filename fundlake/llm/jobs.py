"""Runnable corpus jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import clusters, fingerprints, languages, mixing, ngrams, packing, passages, quality, repeated_bytes, simhash, token_files, toxicity, whitening
from fundlake.session import new_run_dir
from fundlake.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _sha256_of_words(text: str) -> Column:
    """SHA-256 of the words of a text, a space between them."""
    spaced = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.sha2(spaced.cast("binary"), 256)


def _held_out(folds: int, fold: int) -> Column:
    """CRC-32 of the document's id as text leaves ``fold``; a row without an id is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def run_edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and how like it is to an edited copy's and to the next document's."""
    return fingerprints.compare_with_edits(_documents(spark, folder))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, and how many go because an earlier document has the same 13 words."""
    cut = passages.remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", _sha256_of_words("kept_text").alias("kept_sha256"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the fixed limits and lie close enough to others of their language and source."""
    judged = quality.judge_quality(_documents(spark, folder)).withColumnRenamed("id", "doc_id")
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept", "distance")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(_documents(spark, folder))


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a bigram model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return ngrams.score_texts(_documents(spark, folder), ~held_out).withColumnRenamed("id", "doc_id")


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document, and how many go because the same 100 bytes start earlier in the corpus."""
    cut = repeated_bytes.remove_repeated_bytes(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest are held out."""
    docs, learned = _documents(spark, folder), toxicity.learned_from()
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").where(learned))
    scores = toxicity.toxicity_scores(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", F.coalesce(~learned, F.lit(True)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed by temperature: no document left out, no source repeated more than four times."""
    mixed = mixing.mix_sources(_documents(spark, folder), max_repeats=4)
    return mixed.select("doc_id", "source", "epoch", "mix_order")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids are in the token files, written first and read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the rest are held out."""
    docs, held_out = _documents(spark, folder), _held_out(3, 1)
    told = languages.tell_languages(docs, languages.learn_languages(docs.where(~held_out))).withColumnRenamed("id", "doc_id")
    return told.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster after five rounds with 40 centroids, and its distance from the centroid."""
    return clusters.cluster_vectors(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def run_whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's 16 components of largest variance, scaled to variance 1; a deviation too large for a long is missing."""
    white = whitening.whiten_vectors(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
