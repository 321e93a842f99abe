"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Terms are words and word beginnings (so that inflected forms of a stem meet).  From a
bounded sample of labelled documents, Spark counts each term's documents per label; the
terms that tell the labels apart best make up the vocabulary.  Examples with at least one
such term form an inverted index, cut into blocks with the greatest weight of every term
per block.  A document looks at blocks in the order of their best possible cosine and
stops when no block can still reach its ``neighbours`` best examples, so the neighbours
found are exact; where more examples are equally near than are needed, they share the
places left.  They vote with weight cosine, corrected for how strongly each label was
sampled, next to a fixed weight for the rate among examples without any known term.

Every text is read whole.  Null, empty and term-free texts get that base rate.  Without
examples of both labels every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField

from .labelled import labelled_sample
from .rowwise import append_columns, write_once
from .word_hashes import ASCII_PUNCTUATION, WHITE_SPACE, WordTable, slices, words

TABLE = WordTable(WHITE_SPACE + ASCII_PUNCTUATION)
STEMS = (4, 5, 6)
BLOCK = 64
#: Nearest examples that are named with a score.
EVIDENCE = 3


def text_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The term hashes of every text, with repeats."""
    for part in slices(texts):
        hashes, first = words(part, TABLE, STEMS)
        for a, b in zip(first, first[1:], strict=False):
            found = hashes[:, a:b].ravel()
            yield found[found != 0]


def learn_vocabulary(sample: DataFrame, size: int, least_documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted term hashes and their inverse document frequencies, chosen over ``sample`` (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            per_text = [np.unique(t) for t in text_terms(batch.column(0))]
            for value in (0, 1):
                terms = [t for t, y in zip(per_text, label, strict=True) if y == value]
                if terms:
                    found, n = np.unique(np.concatenate(terms), return_counts=True)
                    zero = np.zeros_like(n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(n if value else zero), pa.array(zero if value else n)], names=["term", "toxic", "clean"]
                    )

    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic_total, clean_total = totals.get(1, 0), totals.get(0, 0)
    if not toxic_total or not clean_total:
        return np.empty(0, np.uint64), np.empty(0)
    counts = sample.select("text", "label").mapInArrow(count, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # The signed root of the log-likelihood ratio would favour frequent words; a z-score of the two rates is enough.
    toxic_rate, clean_rate = F.col("toxic") / toxic_total, F.col("clean") / clean_total
    pooled = (F.col("toxic") + F.col("clean") + 1) / (toxic_total + clean_total + 2)
    strength = (toxic_rate - clean_rate) / F.sqrt(pooled * (1 - pooled) * (1 / toxic_total + 1 / clean_total))
    best = (
        counts.where(F.col("toxic") + F.col("clean") >= least_documents)
        .withColumn("strength", strength)
        .where("strength >= 4")
        .orderBy(F.desc("strength"), "term")
        .limit(size)
        .collect()
    )
    terms = np.array([r.term for r in best], np.int64).view(np.uint64)
    weights = np.array([math.log((toxic_total + clean_total + 1) / (r.toxic + r.clean + 1)) for r in best])
    order = np.argsort(terms)
    return terms[order], weights[order]


class Vectors:
    """Texts as unit TF-IDF vectors over a vocabulary."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        self.terms, self.weights = terms, weights
        self.maybe = np.zeros(1 << 20, bool)  # most terms are unknown: one look at a table rules them out
        self.maybe[(terms >> np.uint64(44)).astype(np.int64)] = True

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places in the vocabulary, weights) of every text."""
        for found in text_terms(texts):
            found = found[self.maybe[(found >> np.uint64(44)).astype(np.int64)]] if len(self.terms) else found[:0]
            at = np.searchsorted(self.terms, found)
            at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == found] if len(found) else at
            places, n = np.unique(at, return_counts=True)
            values = (1 + np.log(n)) * self.weights[places]
            yield places, values / (np.sqrt((values**2).sum()) or 1)


class ExampleIndex:
    """An inverted index of the labelled examples: for every term the blocks it occurs in, its weights there and the greatest of them.

    Examples with equal vectors, such as copies, stand in the index once, with their number.
    """

    def __init__(self, n_terms: int, examples: list[tuple[int, int, np.ndarray, np.ndarray]], vote: tuple[float, float], base: float):
        alike: dict[bytes, list[tuple[int, int, np.ndarray, np.ndarray]]] = {}
        for example in sorted(examples, key=lambda e: e[0]):
            alike.setdefault(example[2].tobytes() + example[3].tobytes(), []).append(example)
        groups = sorted(alike.values(), key=lambda g: (g[0][2][np.argmax(g[0][3])], g[0][0]))  # those with the same main term share blocks
        self.ids = [[e[0] for e in group[:EVIDENCE]] for group in groups]
        self.n = np.array([len(group) for group in groups], np.int64)
        toxic = np.array([sum(e[1] for e in group) for group in groups], np.int64)
        self.toxic_vote = toxic * vote[1] / np.maximum(self.n, 1)  # of an example of the group, on average
        self.clean_vote = (self.n - toxic) * vote[0] / np.maximum(self.n, 1)
        self.base = base
        term = np.concatenate([g[0][2] for g in groups]) if groups else np.empty(0, np.int64)
        place = np.repeat(np.arange(len(groups)), [len(g[0][2]) for g in groups])
        weight = np.concatenate([g[0][3] for g in groups]) if groups else np.empty(0)
        self.n_blocks = -(-len(groups) // BLOCK)
        # A row of weights for every term and block where the term occurs; row 0 stands for all others.
        cells, row = np.unique(term * self.n_blocks + place // BLOCK, return_inverse=True)
        self.rows = np.zeros((len(cells) + 1, BLOCK), np.float32)
        self.rows[row + 1, place % BLOCK] = weight
        self.row_of = np.zeros((n_terms, self.n_blocks), np.int32)
        self.row_of.ravel()[cells] = np.arange(1, len(cells) + 1)
        self.block_max = self.rows.max(axis=1)[self.row_of] * np.float32(1.00001)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups of the ``k`` examples with the greatest cosine above 0, their cosines, and how many of each group are among the ``k``."""
        weights = weights.astype(np.float32)
        bounds = weights @ self.block_max[terms]
        order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds > 0)]
        best, cosines = np.empty(0, np.int64), np.empty(0)
        done, step, least = 0, 8, np.finfo(np.float32).tiny
        while done < len(order) and bounds[order[done]] >= least:
            blocks = np.sort(order[done : done + step])
            scores = weights @ self.rows[self.row_of[terms[:, None], blocks]].reshape(len(terms), -1)
            found = np.flatnonzero(scores >= least)
            best = np.concatenate([best, blocks[found // BLOCK] * BLOCK + found % BLOCK])
            cosines = np.concatenate([cosines, scores[found]])
            top = np.lexsort((best, -cosines))[:k]
            best, cosines = best[top], cosines[top]
            enough = int(np.searchsorted(np.cumsum(self.n[best]), k))
            if enough < len(best):
                best, cosines, least = best[: enough + 1], cosines[: enough + 1], cosines[enough]
            done, step = done + step, 2 * step
        before = np.cumsum(self.n[best]) - self.n[best]
        return best, cosines, np.minimum(self.n[best], k - before)


class ToxicityModel:
    def __init__(self, vectors: Vectors, index: ExampleIndex, neighbours: int, base_weight: float):
        self.vectors, self.index, self.neighbours, self.base_weight = vectors, index, neighbours, base_weight

    def scores(self, texts: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """Score and nearest example ids of every text."""
        index, weight = self.index, self.base_weight
        for terms, weights in self.vectors.of(texts):
            if not len(terms):
                yield index.base, []
                continue
            near, cosines, n = index.nearest(terms, weights, self.neighbours)
            toxic, clean = (cosines * n * index.toxic_vote[near]).sum(), (cosines * n * index.clean_vote[near]).sum()
            evidence = [example for group in near[:EVIDENCE] for example in index.ids[group]][:EVIDENCE]
            yield float((toxic + weight * index.base) / (toxic + clean + weight)), evidence


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    where: Column | None = None,
    per_class: int = 4_000,
    vocabulary: int = 4_096,
    least_documents: int = 5,
    neighbours: int = 15,
    base_weight: float = 0.5,
) -> ToxicityModel:
    """Fit on at most ``per_class`` documents labelled toxic and as many labelled clean, among labels that meet ``where``."""
    sample = write_once(labelled_sample(docs, labels, "toxic", per_class, where), "toxicity-sample")
    terms, idf = learn_vocabulary(sample, vocabulary, least_documents)
    vectors = Vectors(terms, idf)

    def vectorise(texts: pa.Array) -> list[pa.Array]:
        found = list(vectors.of(texts))
        return [pa.array([f[0].tolist() for f in found], pa.list_(pa.int32())), pa.array([f[1].tolist() for f in found], pa.list_(pa.float64()))]

    fields = [StructField("terms", ArrayType(IntegerType())), StructField("weights", ArrayType(DoubleType()))]
    rows = append_columns(sample, ["doc_id", "label"], [F.col("text")], fields, vectorise)
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    totals = {r.label: r["count"] for r in (known if where is None else known.where(where)).groupBy("label").count().collect()}
    drawn, empty, examples = {0: 0, 1: 0}, {0: 0, 1: 0}, []
    for r in rows.select("row.*", "terms", "weights").toLocalIterator():
        drawn[r.label] += 1
        if r.terms:
            examples.append((r.doc_id, r.label, np.array(r.terms, np.int64), np.array(r.weights)))
        else:
            empty[r.label] += 1
    vote = tuple(totals.get(y, 0) / max(1, drawn[y]) for y in (0, 1))
    smallest = min((v for v in vote if v), default=1.0)
    vote = tuple(v / smallest for v in vote)
    without = [empty[y] * vote[y] for y in (0, 1)]
    return ToxicityModel(vectors, ExampleIndex(len(terms), examples, vote, without[1] / max(1.0, sum(without))), neighbours, base_weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """(row, score, nearest): each row's toxicity from 0 to 1 and the ids of its nearest examples as evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample and the vocabulary

    def score(texts: pa.Array) -> list[pa.Array]:
        found = list(shared.value.scores(texts))
        return [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))]

    return append_columns(docs, keep, [F.col("text")], [StructField("score", DoubleType()), StructField("nearest", ArrayType(LongType()))], score)


HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score, learned from four fifths of the labels; the rest are held out to measure it."""
    model = learn_toxicity(docs, labels, ~F.expr(HELD_OUT))
    scored = score_toxicity(docs, model, ["doc_id"]).select("row.doc_id", "score", "nearest")
    return scored.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest"
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    return score_toxicity(docs, learn_toxicity(docs, labels), docs.columns).where("score < 0.5").select("row.*")
