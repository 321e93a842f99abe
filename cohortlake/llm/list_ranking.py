"""Running sums along a linked list that is spread over many machines.

The elements know only their successor.  Every task joins the successors that it happens to
hold into chains; each chain then counts as one element of a shorter list, which is dealt
anew.  If it is still too long for one task, a coin decides for each element whether it
travels to its successor's task, which joins at least a quarter of what is left.  When one
chain remains, the sums are handed back down, list by list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rowwise import write_once

#: Elements that one task joins at a time.
TASK_ELEMENTS = 1 << 20


def _find(a: np.ndarray, b: np.ndarray, next_a: np.ndarray, next_b: np.ndarray) -> np.ndarray:
    """Row whose (a, b) is (next_a, next_b), or -1."""
    values, code = np.unique(a, return_inverse=True)
    width = int(b.max()) + 2
    key = code * width + b
    order = np.argsort(key)
    place = np.minimum(np.searchsorted(values, next_a), len(values) - 1)
    wanted = np.where((values[place] == next_a) & (next_b >= 0) & (next_b < width), place * width + next_b, -1)
    at = np.minimum(np.searchsorted(key[order], wanted), len(key) - 1)
    return np.where(key[order][at] == wanted, order[at], -1)


def join_chains(table: pa.Table, weights: list[str]) -> list[np.ndarray]:
    """Per element: first element of its chain, sums before it in the chain; for first elements what follows the chain and its sums."""
    a, b = table["a"].to_numpy(), table["b"].to_numpy()
    next_a, next_b = table["next_a"].to_numpy(), table["next_b"].to_numpy()
    own = np.stack([table[w].to_numpy() for w in weights])
    rows = np.arange(len(a))
    after = _find(a, b, next_a, next_b)
    linked = after >= 0
    first = rows.copy()
    first[after[linked]] = rows[linked]
    before = np.where(first == rows, 0, own[:, first])
    while (first != first[first]).any():
        before += before[:, first]
        first = first[first]
    last = np.flatnonzero(~linked)
    follows_a, follows_b, total = np.full(len(a), -1), np.full(len(a), -1), np.zeros_like(own)
    follows_a[first[last]], follows_b[first[last]] = next_a[last], next_b[last]
    total[:, first[last]] = before[:, last] + own[:, last]
    return [a, b, a[first], b[first], follows_a, follows_b, *before, *total]


def sums_before(elements: DataFrame, weights: list[str], task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """(a, b, weights): for every element the sums of the weights of all elements before it.

    ``elements`` are named by two whole numbers, ``a`` and ``b`` (not negative), and hold their
    successor as ``next_a`` and ``next_b`` (-1 for the last one).  Neighbours in the order of
    (a, b) should often be neighbours in the list: then few chains remain after the first pass.
    """
    names = ["a", "b", "first_a", "first_b", "next_a", "next_b", *[f"before_{w}" for w in weights], *weights]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            joined = join_chains(pa.Table.from_batches(held), weights)
            yield from pa.table(dict(zip(names, joined))).to_batches(max_chunksize=1 << 16)

    count = elements.count()
    dealt = elements.repartitionByRange(max(1, math.ceil(count / task_elements)), "a", "b")
    levels = []
    while True:
        levels.append(write_once(dealt.mapInArrow(run, ", ".join(f"{n} long" for n in names)), "list-chains"))
        chains = levels[-1].where("a = first_a and b = first_b").select("a", "b", "next_a", "next_b", *weights)
        count = chains.count()
        if count <= 1:
            break
        if count <= task_elements:
            dealt = chains.repartition(1)
        else:
            travels = F.expr(f"next_b >= 0 and xxhash64({len(levels)}, a, b) % 2 = 0 and xxhash64({len(levels)}, next_a, next_b) % 2 <> 0")
            meeting = F.when(travels, F.xxhash64("next_a", "next_b")).otherwise(F.xxhash64("a", "b"))
            dealt = chains.repartition(math.ceil(count / task_elements), meeting)
    sums = levels.pop().select("a", "b", *[F.col(f"before_{w}").alias(w) for w in weights])
    while levels:
        chain = sums.select(F.col("a").alias("first_a"), F.col("b").alias("first_b"), *[F.col(w).alias(f"chain_{w}") for w in weights])
        sums = levels.pop().join(chain, ["first_a", "first_b"]).select("a", "b", *[(F.col(f"chain_{w}") + F.col(f"before_{w}")).alias(w) for w in weights])
    return sums
