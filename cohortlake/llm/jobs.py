"""Runnable corpus jobs: each takes a Spark session and the folder holding the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (
    byte_bpe,
    centroids,
    conversations,
    decontamination,
    importance,
    language,
    mixing,
    quality_rules,
    sharding,
    similar_documents,
    token_counts,
    toxicity,
)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names in every process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or reordered, to keep them out of training data."""
    return decontamination.contaminated_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def token_id_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: token count and digests of both."""
    return byte_bpe.digests(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the least id of the group of near copies that it belongs to."""
    return similar_documents.similar_documents(read_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 16 equally long shards."""
    return sharding.assign_shards(read_table(spark, source_dir, "documents"), 16)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens per document, to plan training runs without storing token ids."""
    return token_counts.document_token_counts(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, with its nearest labelled examples."""
    return toxicity.document_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document judged by base rules and by rules learned from the quality labels."""
    return quality_rules.judge_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The longest snapshot of every logged conversation as chat text."""
    return conversations.render_conversations(read_table(spark, source_dir, "conversations"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn in proportion to how much they read like those labelled good."""
    return importance.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, and whether it is one that the corpus knows."""
    return language.document_languages(read_table(spark, source_dir, "documents"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page, from its text, its markup and its address."""
    return language.page_languages(read_table(spark, source_dir, "pages"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is taken so that every source gives its share of words."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings in 16 clusters around centroids, to sample or filter a corpus by topic."""
    return centroids.cluster_vectors(read_table(spark, source_dir, "embeddings"))
