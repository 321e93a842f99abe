"""Connected components, and user accounts linked by a shared e-mail address or phone number.

Components are found by star contraction: every node is connected to the least node
around it, first by its greater neighbours, then by its lesser ones, until every component
is one star around its least node.  The number of rounds grows with the logarithm of the
longest chain.  Each round is checkpointed to the session's shared checkpoint folder.

Accounts are not paired with each other: each is linked to the least account that has the
same e-mail address or phone number, so a key shared by very many accounts costs one link
for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import checkpoint_root


def _least_neighbours(links: DataFrame) -> DataFrame:
    """(node, least) for (node, other) rows, stored so that a join with them can split a hot node."""
    return links.groupBy("node").agg(F.min("other").alias("least")).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (node, other); the component's name is its least node.

    Null nodes link nothing.  Nodes linked only with themselves are a component each.
    """
    checkpoint_root(links.sparkSession)
    known = links.where("node is not null and other is not null").select("node", "other")
    alone = known.where("node = other").select("node").distinct()
    stars = known.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % 1_000_003)).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _least_neighbours(both).select("node", F.least("node", "least").alias("least"))
        # Greater neighbours of a node move to the least node around it ...
        moved = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct().checkpoint()
        # ... and so do the lesser ones, and the node itself.
        least = _least_neighbours(moved)
        lesser = moved.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        stars = lesser.unionByName(least.select("node", F.col("least").alias("other"))).distinct().checkpoint()
    centres = stars.select(F.col("other").alias("node")).unionByName(alone).distinct()
    inner = centres.join(stars, "node", "left_anti").select("node", F.col("node").alias("component"))
    return stars.select("node", F.col("other").alias("component")).unionByName(inner)


def contact_keys(members: DataFrame) -> DataFrame:
    """Distinct (user_id, key) pairs: normalised e-mail (outer white space trimmed, lower-cased) or phone."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    by_email = members.select("user_id", F.concat(F.lit("e:"), email).alias("key")).where(
        F.col("user_id").isNotNull() & email.isNotNull() & (email != "")
    )
    by_phone = members.select("user_id", F.concat(F.lit("p:"), F.col("phone").cast("string")).alias("key")).where(
        F.col("user_id").isNotNull() & F.col("phone").isNotNull()
    )
    return by_email.unionByName(by_phone).distinct()


def duplicate_account_groups(members: DataFrame) -> DataFrame:
    """Ids in a linked group of at least two ids, with the group's least id and size."""
    checkpoint_root(members.sparkSession)
    keys = contact_keys(members).checkpoint()
    first = keys.groupBy("key").agg(F.min("user_id").alias("other")).checkpoint()
    links = keys.join(first, "key").where("user_id != other").select(F.col("user_id").alias("node"), "other")
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")
