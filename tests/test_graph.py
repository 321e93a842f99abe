"""Account linking against a brute-force union-find on the driver (small inputs only)."""

from __future__ import annotations

import re

from cohortlake.operators.graph import duplicate_account_groups
from cohortlake.sources.raw import RawTables


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for uid, email, phone in rows:
        if uid is None:
            continue
        parent.setdefault(uid, uid)
        keys = []
        if email is not None:
            e = re.sub(r"^\s+|\s+$", "", email).lower()
            if e:
                keys.append(("e", e))
        if phone is not None:
            keys.append(("p", phone))
        for k in keys:
            if k in owner:
                union(owner[k], uid)
            else:
                owner[k] = uid
    groups = {}
    for uid in parent:
        groups.setdefault(find(uid), []).append(uid)
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            gid = min(members)
            for m in members:
                out.add((m, gid, len(members)))
    return out


def test_groups_match_union_find_on_odd_tables(spark, odd_dir):
    members = RawTables(spark, odd_dir).members
    rows = [(r.user_id, r.email, r.phone) for r in members.select("user_id", "email", "phone").collect()]
    got = {tuple(r) for r in duplicate_account_groups(members).collect()}
    assert got == _brute_force(rows)
    assert got, "the odd tables hold shared addresses, so some groups must exist"


def test_chain_links_through_email_then_phone(spark):
    # made-up accounts for the test: a-b share an address (case and outer spaces differ), b-c a phone
    rows = [
        ("a", " X@Mail.test ", 1),
        ("b", "x@mail.test", 2),
        ("c", None, 2),
        ("d", "", None),
        ("e", "", None),
        ("f", None, None),
    ]
    df = spark.createDataFrame(rows, "user_id string, email string, phone bigint")
    got = {tuple(r) for r in duplicate_account_groups(df).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}
