"""Jobs over a folder of tables, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import (bpe, byte_repeats, fill_middle, language, mixing, pivots, simhash, token_counts, toxicity,
                             word_repeats)
from metricwatch.llm.folds import held_out
from metricwatch.sources.tables import read_table

#: Tokens that a model reads at once.
TOKEN_LIMIT = 2048


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.train(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    sample = toxicity.labelled_sample(docs, read_table(spark, data_dir, "labels"), ~held_out())
    found = toxicity.score_texts(docs, toxicity.train(sample))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return bpe.encoding_digests(read_table(spark, data_dir, "documents"))


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document occur earlier in a passage of 20 or more, and a digest of the rest."""
    found = word_repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document occur earlier in a passage of 100 or more, and a digest of the rest."""
    found = byte_repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near duplicates and component of every embedding."""
    return pivots.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a model reads at once."""
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_with_moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text rebuilt from that."""
    made = fill_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_middle.original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
