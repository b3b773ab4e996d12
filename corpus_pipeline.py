"""From raw documents to a tokenised training mix, one operator a stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metricwatch.llm import bpe, byte_repeats, mixing, simhash, toxicity
from metricwatch.llm.folds import held_out
from metricwatch.llm.scratch import Scratch
from metricwatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic, by a model of the labelled ones."""
    sample = toxicity.labelled_sample(docs, read_table(spark, sf_dir, "labels"), ~held_out())
    return toxicity.without_toxic(docs, toxicity.train(sample))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that occur earlier."""
    return byte_repeats.cut_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs, os.environ.get("TOKENIZER_DIR"), decode=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
