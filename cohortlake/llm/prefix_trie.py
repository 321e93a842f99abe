"""The tree of shared beginnings of conversations, with what caching them would save.

Conversations that begin with the same turns share the path from the root to where they part.
A node stands for one distinct beginning; the least conversation id that begins so, together
with the number of turns, names it.

Sums over subtrees come from a walk around the tree: every node is entered, then its children
are visited by ascending id, then it is left.  The walk is a linked list of two arcs a node,
and running sums along it (``list_ranking``) give a subtree's total as the difference between
leaving and entering its top, however deep or wide the tree is.

Turns are ordered by number, nulls first, and those with equal numbers by their content's
hash; repeated rows are turns of their own.  Null roles and texts count as empty.  Rows
without a conversation id belong to no conversation and are left out.  Without any
conversation the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .list_ranking import TASK_ELEMENTS, sums_before
from .rowwise import write_once

#: Children of a node that has more than one in so many of all nodes are linked in several tasks.
PARTS = 1024
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: the hash of the conversation up to it (``low``, ``high``) and up to the turn before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = short.withColumn("depth", F.row_number().over(in_order).cast("long")).withColumn("is_last", F.lead("a").over(in_order).isNull())
    marked = placed.withColumn("low", F.xxhash64(F.lit(1), "depth", "a", "b")).withColumn("high", F.xxhash64(F.lit(2), "depth", "a", "b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return marked.select(
        "conv_id",
        "depth",
        "size",
        "is_last",
        F.bit_xor("low").over(so_far).alias("low"),
        F.bit_xor("high").over(so_far).alias("high"),
        F.col("low").alias("own_low"),
        F.col("high").alias("own_high"),
    ).selectExpr("conv_id", "depth", "size", "is_last", "low", "high", "low ^ own_low as up_low", "high ^ own_high as up_high")


def ending_digests(endings: DataFrame) -> DataFrame:
    """(low, high, ends_sha256): digest of the ascending, comma-joined ids of the conversations that end at a node.

    Such a digest has to read its ids one after the other.  They pass by in order and are
    not held, so a node where very many conversations end needs time but no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            low, high, ids = (batch.column(i).to_numpy() for i in range(3))
            starts = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])]) if len(ids) else []
            for start, stop in zip(starts, [*starts[1:], len(ids)]):
                listed = ",".join(map(str, ids[start:stop].tolist())).encode()
                if (low[start], high[start]) == node:
                    digest.update(b"," + listed)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (low[start], high[start]), hashlib.sha256(listed)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["low", "high", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=["low", "high", "ends_sha256"])

    in_order = endings.select("low", "high", "conv_id").repartition("low", "high").sortWithinPartitions("low", "high", "conv_id")
    return in_order.mapInArrow(run, "low long, high long, ends_sha256 string")


def with_relatives(nodes: DataFrame, total: int) -> DataFrame:
    """``nodes`` with ``parent_conv_id`` and the next child of the same parent, ``next_sibling``."""
    parent = ["up_low", "up_high"]
    parents = nodes.where("n_children > 0").select(
        F.col("low").alias("up_low"),
        F.col("high").alias("up_high"),
        F.col("conv_id").alias("parent_conv_id"),
        F.col("first_child").alias("eldest"),
        F.ceil(F.col("n_children") * PARTS / F.lit(float(total))).alias("parts"),
    )
    # Fewer than PARTS nodes can have so many children, so this table is small for any tree.
    busy = F.broadcast(parents.where("parts > 1"))
    children = nodes.where("depth > 0")
    placed = children.join(busy, parent).unionByName(children.join(busy, parent, "left_anti").join(parents.where("parts = 1"), parent))
    part = F.when(F.col("conv_id") == F.col("eldest"), 0).otherwise(F.pmod(F.xxhash64("conv_id"), "parts"))
    placed = placed.withColumn("part", part).withColumn("next_in_part", F.lead("conv_id").over(Window.partitionBy(*parent, "part").orderBy("conv_id")))
    firsts = placed.where("parts > 1").groupBy(*parent, "part").agg(F.min("conv_id").alias("first"))
    later = firsts.select(*parent, "part", F.lead("first").over(Window.partitionBy(*parent).orderBy("part")).alias("first_of_next"))
    linked = placed.join(F.broadcast(later), [*parent, "part"], "left").withColumn("next_sibling", F.coalesce("next_in_part", "first_of_next"))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).withColumn("next_sibling", F.lit(None).cast("long"))
    return root.unionByName(linked.select(root.columns))


def tour(nodes: DataFrame) -> DataFrame:
    """Two arcs a node, entering (b even) and leaving it (b odd), each with the arc that follows."""
    entering = f"named_struct('a', conv_id, 'b', 2 * depth, 'next_a', coalesce(first_child, conv_id), 'next_b', 2 * depth + if(first_child is null, 1, 2), 'n_leaves', if(first_child is null, 1L, 0L), 'saved_tokens', (n_convs - 1) * size)"
    leaving = "named_struct('a', conv_id, 'b', 2 * depth + 1, 'next_a', coalesce(next_sibling, parent_conv_id, -1L), 'next_b', case when next_sibling is not null then 2 * depth when depth > 0 then 2 * depth - 1 else -1L end, 'n_leaves', 0L, 'saved_tokens', 0L)"
    return nodes.selectExpr(f"inline(array({entering}, {leaving}))")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turn, role, text), the empty one included.

    ``conversations`` (conv_id) may name further conversations, which have no turns.

    Returns the node's name (``conv_id``, ``depth``), its parent's (``parent_conv_id``), the
    number of conversations that begin so, of children and of leaves below, and ``saved_tokens``:
    what is saved below by reading every shared turn once, at one token a byte.
    ``ends_sha256`` is the digest of the ids of the conversations that end there.
    """
    begun = write_once(beginnings(turns), "conversation-beginnings")
    endings = begun.where("is_last").select("low", "high", "conv_id")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = ids.join(endings, "conv_id", "left_anti")
        endings = endings.unionByName(silent.select(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"), "conv_id"))
    endings = write_once(endings, "conversation-ends")

    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    described = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    shared = begun.groupBy("low", "high").agg(*described, *[F.max(c).alias(c) for c in ("depth", "size", "up_low", "up_high")])
    root = endings.agg(*described).where("n_convs > 0").select(
        zero.alias("low"), zero.alias("high"), "conv_id", "n_convs", zero.alias("depth"), zero.alias("size"), none.alias("up_low"), none.alias("up_high")
    )
    nodes = write_once(root.unionByName(shared), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_low").alias("low"), F.col("up_high").alias("high"))
    families = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child")), ["low", "high"], "left")
    families = write_once(families.withColumn("n_children", F.coalesce("n_children", zero)), "trie-families")
    linked = write_once(with_relatives(families, families.count()), "trie-links")

    sums = sums_before(tour(linked), ["n_leaves", "saved_tokens"], task_elements)
    left_or_entered = F.when(F.col("b") % 2 == 1, 1).otherwise(-1)
    below = sums.groupBy(F.col("a").alias("conv_id"), F.shiftright("b", 1).alias("depth")).agg(
        *[F.sum(F.col(w) * left_or_entered).alias(w) for w in ("n_leaves", "saved_tokens")]
    )
    return (
        linked.join(below, ["conv_id", "depth"])
        .join(ending_digests(endings), ["low", "high"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"),
        )
    )
