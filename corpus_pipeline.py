"""Documents to token ids: toxic and unreadable texts, near copies and benchmark leaks are removed on the way.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written as
Parquet to the session's shared work folder and read again as the next stage's documents,
so a lost executor costs only running tasks.  Every run starts anew in folders of its own.

Null and empty texts have no language and go at the language stage; without documents every
stage returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm import byte_bpe, decontamination, language, similar_documents, toxicity
from cohortlake.llm.jobs import read_table, tokenizer_file
from cohortlake.llm.rowwise import write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly clean."""
    return toxicity.without_toxic(docs, read_table(spark, source_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the corpus knows."""
    return language.with_known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_documents.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    return byte_bpe.encoded_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the last one's rows."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, source_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
