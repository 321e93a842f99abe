"""Joining documents whose sets of five-word shingles have a high Jaccard similarity.

The join is exact.  Documents with equal sets count as one.  Of every set only its first
shingles in hash order are compared at first: so many that two similar sets must share
at least ``least_shared`` of them.  These are put in order from rare to frequent, and a prefix of them
gives the signatures that a document is found by: each rare shingle alone, and frequent
ones as pairs, which far fewer documents have in common.  A pair needs two shared shingles
where one would do, so the prefix is extended until even the greatest possible number of
differences leaves one signature that both documents have.  Pairs are formed inside small
classes of shingles only, which keeps their number in proportion to the text.

Documents that share a signature meet in a block, where they are compared on their whole
sets.  A block gives the links that connect its documents, never all pairs.  Large blocks
are dealt into parts of bounded size; only documents that are then still apart from the
block's largest component are compared with its other parts, two parts at a time.  If even
these documents fill several parts, those are left out first whose shingles are mostly in no
other set of the block, such as texts that have nothing but a long passage in common.

Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text
with fewer than five words has its whole sequence as its only shingle.  Null, empty and
blank texts have no shingles and link with nothing.  Rows without an id take no part and
get no component; rows that repeat an id are separate texts, named alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from ..operators.graph import connected_components
from .rowwise import append_columns, write_once
from .word_hashes import WHITE_SPACE, WordTable, mix, sequences, slices, words

TABLE = WordTable(WHITE_SPACE)
SHINGLE = 5
#: Sets are similar if 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles in more of the compared sets than this are frequent.
RARE = 100
#: The table that rules out texts before a join has two to this power bits (16 MB).
LIKELY_BITS = 27


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    sets = []
    for part in slices(texts):
        hashes, first = words(part, TABLE)
        runs = sequences(hashes, SHINGLE)
        for a, b in zip(first, first[1:], strict=False):
            sets.append(np.unique(runs[a : b - SHINGLE + 1]) if b - a >= SHINGLE else sequences(hashes[a:b], b - a) if b > a else runs[:0])
    return sets


def least_common(n: int) -> int:
    """How many of its ``n`` shingles a set shares with every set similar to it."""
    return -(-PERCENT * n // 100)


def extra(n: int) -> int:
    return max(1, n // 8)


def head_size(n: int) -> int:
    """How many of the first of ``n`` shingles are compared."""
    return min(n, n - least_common(n) + extra(n))


def least_shared(n: int) -> int:
    """How many of these a similar set has among its own, which may be fewer if it is smaller."""
    return extra(least_common(n))


def set_name(shingles: np.ndarray) -> int | None:
    """A number that names a set of shingles; None for an empty one."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node, head): set size, the set's name, and its first shingles."""

    def describe(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts)
        heads = [s[: head_size(len(s))].view(np.int64) for s in sets]
        return [pa.array(map(len, sets), pa.int64()), pa.array(map(set_name, sets), pa.int64()), pa.array(heads, pa.list_(pa.int64()))]

    fields = [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("head", ArrayType(LongType()))]
    return append_columns(docs, ["doc_id"], [F.col("text")], fields, describe).select("row.doc_id", "n_shingles", "node", "head")


def hot_shingles(heads: DataFrame, share: float = 0.001) -> np.ndarray:
    """Sorted shingles in at least ``share`` of all heads; their number is bounded by the mean head over ``share``."""

    def count(batches):
        seen = [batch.column(0) for batch in batches]
        if seen:
            found, n = np.unique(np.concatenate([s.flatten().to_numpy() for s in seen]), return_counts=True)
            often = n >= max(2, share * sum(map(len, seen)))
            yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(n[often])], names=["shingle", "n"])

    total = heads.count()
    counts = heads.select("head").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r.shingle for r in counts.where(F.col("n") >= max(RARE, share * total)).collect()], np.int64))


def _pairs(shingles: np.ndarray, n: int, left: int) -> list[int]:
    """Signatures of frequent ``shingles`` (in hash order) that ``left`` - 1 differences cannot all break."""
    found: list[int] = []
    # A level holds sets whose larger partner has so many bits in its size; a set near the edge belongs to two.
    for level in range(n.bit_length(), (100 * n // PERCENT).bit_length() + 1):
        classes = least_shared(least_common(1 << (level - 1))) - 1
        if classes < 1:
            found += mix(shingles[:left].view(np.uint64) + np.uint64(level)).tolist()
            continue
        owner = (mix(shingles.view(np.uint64)) % np.uint64(classes)).astype(np.int64)
        again = np.ones(len(shingles), np.int64)
        again[np.unique(owner, return_index=True)[1]] = 0  # the first of a class makes no pair yet
        upto = int(np.searchsorted(np.cumsum(again), left)) + 1
        for one in np.unique(owner[:upto]):
            members = shingles[:upto][owner[:upto] == one].view(np.uint64)
            a, b = np.triu_indices(len(members), 1)
            found += mix(mix(members[a] + np.uint64(level)) + members[b]).tolist()
    return found


def signatures(n: int, shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """What a set of size ``n`` is found by, from those of its first shingles that other sets have too."""
    head = head_size(n)
    left = head - least_shared(n) + 1 - (head - len(shingles))  # the others come first and match nothing
    if left <= 0:
        return np.empty(0, np.int64)
    rare = frequency <= RARE
    alone = shingles[rare][np.lexsort((shingles[rare].view(np.uint64), frequency[rare]))][:left]
    pairs = _pairs(np.sort(shingles[~rare].view(np.uint64)).view(np.int64), n, left - len(alone)) if left > len(alone) else []
    return np.unique(np.concatenate([alone, np.array(pairs, np.uint64).view(np.int64)]))


def find_signatures(described: DataFrame, sizes: DataFrame) -> DataFrame:
    """(signature, node) of all sets with a shingle in common; ``sizes`` has (node, n_shingles)."""
    heads = described.where("node is not null").select("node", "head")
    shared = heads.sparkSession.sparkContext.broadcast(hot_shingles(heads))

    def part(heads: pa.Array) -> list[pa.Array]:
        values = heads.flatten().to_numpy()
        owner = np.repeat(np.arange(len(heads)), heads.value_lengths().to_numpy())
        hot = np.isin(values, shared.value)
        lists = []
        for mask in (~hot, hot):
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[mask], minlength=len(heads)))])
            lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[mask])))
        return lists

    both = [StructField(name, ArrayType(LongType())) for name in ("cool", "hot")]
    parted = append_columns(heads, ["node"], [F.col("head")], both, part)
    around = Window.partitionBy("shingle")
    cool = (
        parted.select("row.node", F.explode("cool").alias("shingle"))
        .select("node", "shingle", F.count(F.lit(1)).over(around).alias("n"), F.min("node").over(around).alias("least"), F.max("node").over(around).alias("greatest"))
        .where("least != greatest")
        .select("node", "shingle", "n")
    )
    hot = parted.select("row.node", F.explode("hot").alias("shingle"), F.lit(1 << 62).alias("n"))
    known = cool.unionByName(hot).groupBy("node").agg(F.collect_set(F.struct("shingle", "n")).alias("known")).join(sizes, "node")

    def sign(n_shingles: pa.Array, shingles: pa.Array, n: pa.Array) -> list[pa.Array]:
        columns = [c.to_numpy(zero_copy_only=False) for c in (shingles, n)]
        return [pa.array([signatures(size, *given) for size, *given in zip(n_shingles.to_pylist(), *columns, strict=True)], pa.list_(pa.int64()))]

    inputs = [F.col("n_shingles"), F.col("known.shingle"), F.col("known.n")]
    signed = append_columns(known, ["node"], inputs, [StructField("signatures", ArrayType(LongType()))], sign)
    return write_once(signed.select(F.explode("signatures").alias("signature"), "row.node"), "signatures")


def linked(names: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of names that connect all similar sets, compared through an index of their shingles.

    First every set that is similar to none before it is compared with all sets, and stands
    for those like it.  Sets that stand for nothing can then only link different groups, for
    which only the shingles count that more than one group has.
    """
    sizes = np.array(list(map(len, sets)))
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    by_shingle, ends = owner[order], np.cumsum(np.bincount(place))
    starts = np.concatenate([[0], ends[:-1]])
    first = np.concatenate([[0], np.cumsum(sizes)])
    label = np.full(len(sets), -1)

    def similar_to(one: int, shingles: np.ndarray) -> np.ndarray:
        n = ends[shingles] - starts[shingles]
        at = np.repeat(starts[shingles] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(by_shingle[at], minlength=len(sets))
        return np.flatnonzero(100 * common >= PERCENT * (sizes + sizes[one] - common))

    def join(one: int, similar: np.ndarray) -> Iterator[tuple[int, int]]:
        for group, at in zip(*np.unique(label[similar], return_index=True), strict=True):
            if group not in (-1, label[one]):
                yield int(names[one]), int(names[similar[at]])
                label[label == group] = label[one]

    stands = np.zeros(len(sets), bool)
    for one in range(len(sets)):
        if label[one] == -1:
            stands[one], label[one] = True, one
            similar = similar_to(one, place[first[one] : first[one + 1]])
            new = similar[label[similar] == -1]
            yield from ((int(names[one]), int(names[other])) for other in new)
            label[new] = one
            yield from join(one, similar)

    groups = label[by_shingle]
    mixed = np.minimum.reduceat(groups, starts) != np.maximum.reduceat(groups, starts)
    n_mixed = np.bincount(owner[mixed[place]], minlength=len(sets))
    for one in np.flatnonzero(~stands & (100 * n_mixed >= PERCENT * sizes)):
        shingles = place[first[one] : first[one + 1]]
        yield from join(one, similar_to(one, shingles[mixed[shingles]]))


def likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id may be in ``ids``: all that are, and few others.

    A table of ``LIKELY_BITS`` bits, whatever the number of ids, keeps most other texts out of
    the join that follows.  With very many ids it lets more pass.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - LIKELY_BITS)
    marked = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    kept = docs.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"))
    return kept.where(F.getbit(byte, (position % 8).cast("int")) == 1).drop("bucket", "bits")


def block_sets(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(node, block, shingles) of every set in each of its blocks; ``places`` has (doc_id, node, blocks)."""

    def read(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts)
        return [pa.array(map(set_name, sets), pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

    fields = [StructField("name", LongType()), StructField("shingles", ArrayType(LongType()))]
    places = write_once(places, "places")
    texts = likely(docs.select("doc_id", "text"), places.select("doc_id"))
    sets = append_columns(texts.join(places, "doc_id"), ["node", "blocks"], [F.col("text")], fields, read)
    return sets.where("name = row.node").select("row.node", F.explode("row.blocks").alias("block"), "shingles")


def link_blocks(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(node, other) links between similar sets of the same block; ``places`` has (doc_id, node, blocks)."""

    def compare(table: pa.Table) -> pa.Table:
        names, first = np.unique(table.column("node").to_numpy(), return_index=True)
        shingles = table.column("shingles").to_numpy()
        found = list(linked(names, [shingles[i] for i in first]))
        return pa.table({"node": pa.array([f[0] for f in found], pa.int64()), "other": pa.array([f[1] for f in found], pa.int64())})

    return write_once(block_sets(docs, places).groupBy("block").applyInArrow(compare, "node long, other long"), "links")


def deal_blocks(signed: DataFrame, nodes: DataFrame, most_shingles: int) -> DataFrame:
    """(leader, parts, node, doc_id, n_shingles, part, everywhere): which nodes to compare with which.

    All nodes with a common signature meet at its leader, the first of them in hash order.
    What meets at one leader is dealt into parts of about ``most_shingles``; the first
    nodes in hash order are in every part, so that the parts' components hang together.
    """
    order = F.xxhash64("node")
    leaders = write_once(signed.groupBy("signature").agg(F.min_by("node", order).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "leaders")
    met = write_once(signed.join(leaders, "signature").select("leader", "node").distinct().join(nodes, "node"), "met")
    parts = met.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / most_shingles).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    dealt = met.join(write_once(parts, "parts"), "leader")
    first = F.pmod(order, F.lit(1 << 20)) * F.col("n") < 50 * (1 << 20)
    return dealt.select("leader", "parts", "node", "doc_id", "n_shingles", F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int").alias("part"), first.alias("everywhere"))


def unlike_others(docs: DataFrame, met: DataFrame) -> DataFrame:
    """(leader, node) of sets similar to nothing at their leader, as too many of their shingles are in no other set there."""
    sets = block_sets(docs, met.groupBy("doc_id", "node").agg(F.collect_list("leader").alias("blocks")))
    return (
        sets.select(F.col("block").alias("leader"), "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("other"), F.min("size").alias("size"))
        .where("node = other")
        .groupBy("leader", "node", "size")
        .agg(F.count(F.lit(1)).alias("own"))
        .where(100 * (F.col("size") - F.col("own")) < PERCENT * F.col("size"))
        .select("leader", "node")
    )


def count_parts(met: DataFrame, part_shingles: int) -> DataFrame:
    """(leader, lone, joined): parts for the nodes that are ``apart`` and for the others, at leaders with any apart."""

    def parts(nodes: str) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.sum(F.expr(f"if({nodes}, n_shingles, 0)")) / part_shingles).cast("int"))

    return met.groupBy("leader").agg(parts("apart").alias("lone"), parts("not apart").alias("joined"), F.max("apart").alias("any")).where("any").drop("any")


def pair_parts(met: DataFrame, part_shingles: int) -> DataFrame:
    """(doc_id, node, blocks): blocks of two parts each, in which nodes that are ``apart`` meet all others of their leader."""

    def block(kind: int, one: Column, other: Column) -> Column:
        return F.xxhash64("leader", F.lit(kind), one, other)

    part, lone, joined = F.col("part"), F.sequence(F.lit(0), F.col("lone") - 1), F.sequence(F.lit(0), F.col("joined") - 1)
    with_joined = F.transform(joined, lambda other: block(0, part, other))
    with_lone = F.transform(F.filter(lone, lambda other: other != part), lambda other: block(1, F.least(part, other), F.greatest(part, other)))
    blocks = F.when(F.col("apart"), F.concat(with_joined, with_lone)).otherwise(F.transform(lone, lambda other: block(0, other, part)))
    dealt = met.join(count_parts(met, part_shingles), "leader").withColumn("part", F.expr("cast(pmod(xxhash64(node, 2), if(apart, lone, joined)) as int)"))
    return dealt.groupBy("doc_id", "node").agg(F.flatten(F.collect_list(blocks)).alias("blocks"))


def link_components(docs: DataFrame, signed: DataFrame, nodes: DataFrame, most_shingles: int = 4_000_000) -> DataFrame:
    """(node, component) of the ``nodes`` that are linked, found among those with a common signature."""

    def places(rows: DataFrame) -> DataFrame:
        parts = F.when(F.col("everywhere"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
        return rows.groupBy("doc_id", "node").agg(F.flatten(F.collect_list(F.transform(parts, lambda part: F.xxhash64("leader", part)))).alias("blocks"))

    dealt = write_once(deal_blocks(signed, nodes, most_shingles), "blocks")
    links = link_blocks(docs, places(dealt))
    components = write_once(connected_components(links), "components")
    # Blocks in one part are done.  In the others, whatever is not in the largest component is compared with all the rest.
    split = dealt.where("parts > 1").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = split.groupBy("leader", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("leader").agg(F.max_by("component", "n").alias("largest"), F.count(F.lit(1)).alias("components"))
    apart = write_once(split.join(sizes.where("components > 1"), "leader").select("leader", "node", "doc_id", "n_shingles", F.expr("component != largest").alias("apart")), "apart")
    if apart.isEmpty():
        return components
    half = most_shingles // 2
    many = count_parts(apart, half).where("lone > 1").select("leader")
    if not many.isEmpty():
        apart = write_once(apart.join(unlike_others(docs, apart.join(many, "leader")), ["leader", "node"], "left_anti"), "apart")
    more = link_blocks(docs, pair_parts(apart, half))
    return connected_components(more.unionByName(components.select("node", F.col("component").alias("other"))))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the least id that links lead to, its own included."""
    described = write_once(describe_sets(docs), "shingles")
    nodes = write_once(described.where("node is not null and doc_id is not null").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "sets")
    signed = find_signatures(described, nodes.select("node", "n_shingles"))
    components = link_components(docs, signed, nodes)
    named = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = write_once(named.join(least, "component").select("node", "component_id"), "components")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.drop("head").join(found, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents with the least id of their component, with all their columns; rows without an id stay."""
    copies = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
