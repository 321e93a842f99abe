"""Choosing training documents that resemble a target, by importance resampling.

Two generative models over hashed single words and word pairs are counted: one on all
documents, one on a bounded sample of documents labelled good.  A text's importance weight
is the ratio of its probabilities under the two models; its logarithm is the sum of the log
ratios of all its features.  Adding Gumbel noise to the logarithms and keeping the greatest
sums draws a sample without replacement in proportion to the weights.  The noise comes from
the document id, so every run, and every retried task, draws alike.

The place of the cut is found by counting, digit by digit, without sorting the documents.
Null and empty texts have the log weight 0.  Repeated rows get equal weights and noise, and
documents tied at the cut are all kept.  An empty table gives an empty one; without good
examples all buckets are equally likely under the target model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from .labelled import labelled_sample
from .rowwise import append_columns, write_once
from .word_hashes import WHITE_SPACE, WordTable, sequences, slices, words

TABLE = WordTable(WHITE_SPACE)
BUCKET_BITS = 16


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per part of a column: buckets of all words and word pairs, and the text each belongs to."""
    shift = np.uint64(64 - BUCKET_BITS)
    begin = 0
    for part in slices(texts):
        hashes, first = words(part, TABLE)
        owner = np.repeat(np.arange(len(part)), np.diff(first))
        pairs = sequences(hashes, 2)
        inside = owner[1:] == owner[:-1] if len(owner) else np.empty(0, bool)
        buckets = np.concatenate([hashes, pairs[inside]]) >> shift
        yield buckets.astype(np.int64), begin + np.concatenate([owner, owner[1:][inside]])
        begin += len(part)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each of the ``2**BUCKET_BITS`` buckets occurs in the texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for buckets, _ in text_features(batch.column(0)):
                total += np.bincount(buckets, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for r in docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of how much likelier a bucket is under the target model than under the raw one."""

    def share(counts: np.ndarray) -> np.ndarray:
        return (counts + smoothing) / (counts.sum() + smoothing * len(counts))

    return np.log(share(target)) - np.log(share(raw))


def importance(docs: DataFrame, keep: list[str], ratios: np.ndarray) -> DataFrame:
    """(row, log_weight): log of how much likelier each text is under the target model."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(texts: pa.Array) -> list[pa.Array]:
        sums = np.zeros(len(texts))
        for buckets, owner in text_features(texts):
            sums += np.bincount(owner, shared.value[buckets], minlength=len(texts))
        return [pa.array(sums)]

    return append_columns(docs, keep, [F.col("text")], [StructField("log_weight", DoubleType())], weigh)


def greatest_cut(rows: DataFrame, column: str, k: int, digit_bits: int = 12) -> int | None:
    """The k-th greatest value of a non-negative long column, or None if there are fewer rows."""
    shift, prefix, left = 60, 0, k
    while True:
        digit = F.shiftright(column, shift)
        counts = rows.where(F.shiftright(column, min(62, shift + digit_bits)) == (prefix >> digit_bits if shift < 60 else 0)) if shift < 60 else rows
        found = {r.digit: r["count"] for r in counts.groupBy(digit.alias("digit")).count().collect()}
        for value in sorted(found, reverse=True):
            if left <= found[value]:
                break
            left -= found[value]
        else:
            return None
        if shift == 0:
            return value
        shift, prefix = max(0, shift - digit_bits), value << min(digit_bits, shift)


def resample(docs: DataFrame, labels: DataFrame, per_class: int = 20_000, share: float | None = None) -> DataFrame:
    """Every document's weight, its weight with noise, and whether it is in the sample.

    ``share`` of the documents are drawn; by default the share that is good among the
    labelled ones.  The target model is fitted on at most ``per_class`` good documents.
    """
    target = labelled_sample(docs, labels, "quality", per_class).where("label = 1")
    ratios = log_ratios(bucket_counts(target), bucket_counts(docs))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("noise"), "doc_id"), 11) + 0.5) / float(1 << 53)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    # A long that orders as the sum does, to find the cut by counting.
    place = F.round((F.greatest(F.lit(-1e9), F.least(F.lit(1e9), noisy)) + 1e9) * 1e9).cast("long")
    weighed = write_once(importance(docs, ["doc_id"], ratios).select("row.doc_id", "log_weight").select("*", noisy.alias("noisy_weight"), place.alias("place")), "importance")
    if share is None:
        share = labels.agg(F.avg("quality")).first()[0] or 0.0
    cut = greatest_cut(weighed, "place", max(1, round(share * weighed.count())))
    kept = F.col("place") >= cut if cut is not None else F.lit(True)
    return weighed.select("doc_id", "log_weight", "noisy_weight", kept.alias("kept"))
