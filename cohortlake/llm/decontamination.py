"""Finding benchmark passages in documents by greedy string tiling.

A document and a benchmark item are compared when they share a seed, a run of
``min_match`` words.  The item is then tiled: the longest run of words that stands in
both and is unmarked on both sides is marked, again and again, down to ``min_match``
words.  The share of the item's words under tiles is its coverage.  Since tiles may lie
in any order, a passage whose sentences were reordered is still covered.

Words are runs of letters and digits of any script, ASCII letters in lower case; punctuation,
typographic or not, does not count.  Items shorter than ``min_match`` words are matched by their
whole sequence; they are reported, but no document is removed for them alone.  Of items
that are equally well covered, the one with the longest tile and then the least id is named.

Benchmark items are processed in blocks of at most ``block_words`` words, one pass over
the documents for each, so what every task holds is bounded however large the benchmark
set grows.  Null or empty texts match nothing; repeated documents and items each count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from .word_hashes import ASCII_PUNCTUATION, WHITE_SPACE, WordTable, sequences, slices, words

TABLE = WordTable(WHITE_SPACE + ASCII_PUNCTUATION)
MATCH_FIELDS = [
    StructField("item_id", LongType()),
    StructField("coverage", DoubleType()),
    StructField("n_tiles", IntegerType()),
    StructField("longest_tile", IntegerType()),
]


def _free_runs(marked: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words without a mark."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return np.flatnonzero(sums[length:] == sums[:-length]) if length <= len(marked) else np.empty(0, np.int64)


def _common_run(item: np.ndarray, text: np.ndarray, item_marked: np.ndarray, text_marked: np.ndarray, length: int) -> tuple[int, int] | None:
    """The first unmarked run of ``length`` words of the item that the text has unmarked too."""
    item_at, text_at = _free_runs(item_marked, length), _free_runs(text_marked, length)
    if not len(item_at) or not len(text_at):
        return None
    item_runs, text_runs = sequences(item, length)[item_at], sequences(text, length)[text_at]
    found = np.flatnonzero(np.isin(item_runs, text_runs))
    if not len(found):
        return None
    return int(item_at[found[0]]), int(text_at[np.flatnonzero(text_runs == item_runs[found[0]])[0]])


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> list[int]:
    """Lengths of the tiles, longest first, that cover ``item`` with runs of ``text`` (both word hashes)."""
    item_marked, text_marked = np.zeros(len(item), bool), np.zeros(len(text), bool)
    tiles: list[int] = []
    longest = min(len(item), len(text))
    while longest >= min_match:
        low, high, best = min_match, longest, None
        while low <= high:  # a common run contains shorter ones, so halving finds the longest
            middle = (low + high) // 2
            if found := _common_run(item, text, item_marked, text_marked, middle):
                low, best = middle + 1, (middle, *found)
            else:
                high = middle - 1
        if best is None:
            break
        longest, i, j = best
        item_marked[i : i + longest] = True
        text_marked[j : j + longest] = True
        tiles.append(longest)
    return tiles


class Items:
    """Word hashes of a block of benchmark items and the index of their seeds."""

    def __init__(self, ids: list[int], texts: pa.Array, min_match: int):
        hashes, first = words(texts, TABLE)
        self.ids, self.min_match = ids, min_match
        self.words = [hashes[a:b] for a, b in zip(first, first[1:], strict=False)]
        self.by_seed: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for k, item in enumerate(self.words):
            if len(item):
                length = min(min_match, len(item))
                for seed in sequences(item, length).tolist():
                    self.by_seed[length][seed].add(k)
        # The seed that begins at each word of each item, 0 where none does, to see how much of an item a text can cover.
        self.size = np.array(list(map(len, self.words)), np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.begins = np.zeros(int(self.size.sum()), np.uint64)
        for item, start in zip(self.words, self.start):
            if len(item):
                seeds = sequences(item, min(min_match, len(item)))
                self.begins[start : start + len(seeds)] = seeds
        self.seeds = {length: np.array(sorted(seeds), np.uint64) for length, seeds in self.by_seed.items()}
        self.by_seed = {length: dict(seeds) for length, seeds in self.by_seed.items()}

    def coverable(self, items: np.ndarray, seeds: np.ndarray, length: int, min_coverage: float) -> list[int]:
        """Those of the ``items`` that have enough words under ``seeds``; tiles lie nowhere else."""
        size = self.size[items]
        offset = np.cumsum(size) - size
        hits = np.isin(self.begins[np.repeat(self.start[items] - offset, size) + np.arange(size.sum())], seeds)
        so_far = np.concatenate([np.zeros(length, np.int64), np.cumsum(hits)])
        under = so_far[length:] > so_far[:-length]
        return items[np.add.reduceat(under.astype(np.int64), offset) >= min_coverage * size].tolist()

    def matches(self, texts: pa.Array, min_coverage: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item id, coverage, tiles, longest tile) of each text and item that match."""
        hashes, first = words(texts, TABLE)
        for length, seeds in self.seeds.items():
            runs = sequences(hashes, length)
            hits = np.flatnonzero(seeds[np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)] == runs)
            rows = np.searchsorted(first, hits, "right") - 1
            inside = hits + length <= first[rows + 1]
            hits, rows = hits[inside], rows[inside]
            for row in np.unique(rows).tolist():
                at = hits[rows == row]
                found = np.unique(runs[at])
                sharing = np.array(sorted(set().union(*(self.by_seed[length][s] for s in found.tolist()))))
                candidates = self.coverable(sharing, found, length, min_coverage)
                if not candidates:
                    continue
                # Only words under a seed can be tiled; a gap between them becomes one word that matches nothing.
                under = np.unique((at[:, None] + np.arange(length)).ravel())
                text = np.insert(hashes[under], np.flatnonzero(np.diff(under) > 1) + 1, 0)
                for k in candidates:
                    tiles = tile(self.words[k], text, length)
                    coverage = sum(tiles) / len(self.words[k])
                    if coverage >= min_coverage:
                        yield row, self.ids[k], coverage, len(tiles), tiles[0]


def _plain(text: str) -> Column:
    """The text with a space for everything between its words."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[tuple[list[int], pa.Array]]:
    """(item ids, texts) of the benchmark in blocks of about ``block_words`` words, streamed to the driver."""
    ids, texts, size = [], [], 0
    for r in benchmark.select(F.col("item_id").cast("long"), _plain("text").alias("text")).where("text is not null").toLocalIterator():
        n = r.text.count(" ") + 1
        if ids and size + n > block_words:
            yield ids, pa.array(texts, pa.string())
            ids, texts, size = [], [], 0
        ids, texts, size = [*ids, r.item_id], [*texts, r.text], size + n
    if ids:
        yield ids, pa.array(texts, pa.string())


def _search(docs: DataFrame, block: tuple[list[int], pa.Array], min_match: int, min_coverage: float, clean: bool) -> DataFrame:
    """``docs`` (row, text): the matches with one block of items, or the rows without any if ``clean``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    schema = StructType([docs.schema["row"], *([docs.schema["text"]] if clean else MATCH_FIELDS)])
    types = (pa.int64(), pa.float64(), pa.int32(), pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*shared.value, min_match)
        for batch in batches:
            begin, found = 0, []
            for part in slices(batch.column(1)) if batch.num_rows else ():
                found += [(begin + row, *match) for row, *match in items.matches(part, min_coverage)]
                begin += len(part)
            if clean:
                kept = np.ones(batch.num_rows, bool)
                kept[[row for row, *_, longest in found if longest >= min_match]] = False
                yield batch.filter(pa.array(kept))
            elif found:
                rows, *columns = zip(*found, strict=True)
                arrays = [batch.column(0).take(pa.array(rows)), *map(pa.array, columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.mapInArrow(run, schema)


def _packed(docs: DataFrame, keep: list[str]) -> DataFrame:
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), _plain("text").alias("text"))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], min_match: int = 5, min_coverage: float = 0.6, block_words: int = 1_000_000
) -> DataFrame:
    """(row, item_id, coverage, n_tiles, longest_tile) of every document and benchmark item that match."""
    packed = _packed(docs, keep)
    found = [_search(packed, block, min_match, min_coverage, False) for block in item_blocks(benchmark, block_words)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], StructType([packed.schema["row"], *MATCH_FIELDS]))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document: its best covered item, and how many items it holds."""
    found = contaminated(docs, benchmark, ["doc_id"]).select("row.doc_id", *[f.name for f in MATCH_FIELDS])
    best = Window.partitionBy("doc_id").orderBy(F.desc("coverage"), F.desc("longest_tile"), "item_id")
    return (
        found.withColumn("n_items", F.count(F.lit(1)).over(Window.partitionBy("doc_id")))
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .drop("place")
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.6, block_words: int = 1_000_000
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns and no shuffle."""
    clean = _packed(docs, docs.columns)
    for block in item_blocks(benchmark, block_words):
        clean = _search(clean, block, min_match, min_coverage, True)
    return clean.select("row.*")
