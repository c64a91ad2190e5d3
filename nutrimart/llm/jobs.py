"""The operators applied to whole tables of a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrimart.llm import bpe, divergence, hamming, hard_negatives, html_text, language, licenses, mixing, passages, quality, simhash, word_quality


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements and verdicts of every document."""
    return quality.judge(_table(spark, sf_dir, "documents"))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every page."""
    return html_text.extract_pages(_table(spark, sf_dir, "pages"))


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    return language.predict_languages(_table(spark, sf_dir, "documents"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words to take of every document so that sources come near their target weights."""
    return mixing.mix_by_words(_table(spark, sf_dir, "documents"))


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds too."""
    return passages.repeated_passages(_table(spark, sf_dir, "documents"))


def label_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document."""
    return licenses.label_documents(_table(spark, sf_dir, "documents"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest neighbours of every fiftieth embedding among all."""
    return hamming.nearest_embeddings(_table(spark, sf_dir, "embeddings"))


def encode_with_bpe(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.encode_documents(_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the word use of every source is from the others of its language."""
    return divergence.audit(_table(spark, sf_dir, "documents"))


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    return word_quality.predict_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def mine_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding."""
    return hard_negatives.mine_embeddings(_table(spark, sf_dir, "embeddings"))
