"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, where: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` documents for each label value, 0 and 1.

    Documents are taken in the order of their id's hash, so the choice does not depend on
    how the table is laid out.  The ids, bounded by ``per_class``, are broadcast to the text.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label in (0, 1)")
    known = known if where is None else known.where(where)
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
