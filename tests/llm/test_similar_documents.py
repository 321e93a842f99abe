"""The similarity join against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlake.llm import similar_documents as sd

SCHEMA = "doc_id long, text string, node string, component string"


def brute_force(rows):
    """doc_id -> (n_shingles, component) by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lowered.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def found(spark, rows):
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in sd.similar_documents(docs).collect()}


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize(("rare", "most_shingles"), [(100, 4_000_000), (3, 300)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, rare, most_shingles):
    # The second case finds groups of copies by pairs of frequent shingles, and compares them in parts.
    monkeypatch.setattr(sd, "RARE", rare)
    monkeypatch.setattr(sd.link_components, "__defaults__", (most_shingles,))
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for length in (6, 12, 30, 45, 90, 150, 400):
        base = [f"b{length}-{i}" for i in range(length)]
        texts += [edited(base, rng, rng.randrange(length // 12 + 2)) for _ in range(14)]
        chain = base
        for _ in range(10):  # copies of copies: the ends are not similar, but connected
            chain = edited(chain, rng, max(1, length // 60))
            texts.append(chain)
        texts += [[f"u{rng.randrange(10**9)}" for _ in range(length // 2)] + passage for _ in range(8)]
    rng.shuffle(texts)
    rows = [(i * 7, " ".join(t)) for i, t in enumerate(texts)]
    assert found(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("copies", [1, 2])
def test_texts_with_a_common_passage_are_compared_in_bounded_blocks(spark, monkeypatch, copies):
    monkeypatch.setattr(sd, "RARE", 3)
    monkeypatch.setattr(sd.link_components, "__defaults__", (3_000,))
    blocks, link_blocks = [], sd.link_blocks

    def watched(docs, places):
        sizes = places.selectExpr("node", "explode(blocks) as block").groupBy("block").count()
        blocks.append([r["count"] for r in sizes.collect()])
        return link_blocks(docs, places)

    monkeypatch.setattr(sd, "link_blocks", watched)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(54)]
    rows = []
    for i in range(240 // copies):
        own = [f"u{i}-{k}" for k in range(50)]
        rows += [(i * copies + k, " ".join([*own, f"end{k}", *passage])) for k in range(copies)]
    rng.shuffle(rows)
    assert found(spark, rows) == brute_force(rows)
    # About 30 texts of 101 shingles make 3,000; all 240 share the passage.
    assert len(blocks[0]) > 1
    assert max((n for second in blocks[1:] for n in second), default=0) < 60
    assert copies > 1 or not any(blocks[1:])


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One  two"), (5, "one\ttwo"), (6, "one two three"), (7, "É a b c d e"), (8, "é a b c d e"), (9, "x " * 200_000), (10, "X x x x x")]
    got = found(spark, rows)
    assert got == brute_force(rows)
    assert got[5][1] == 4 and got[8][1] == 8 and got[10][1] == 9


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "x", "y"), (3, "a b c d e f", "x", "y"), (3, "a b c d e f", "x", "y"), (2, "a b c d e f", "x", "y")], SCHEMA)
    assert sorted(tuple(r)[::2] for r in sd.similar_documents(docs).where("doc_id is not null").collect()) == [(2, 2), (3, 2), (3, 2)]
    kept = sd.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, None]
    assert sd.similar_documents(docs.limit(0)).collect() == []


def test_similar_sets_always_have_a_common_signature():
    rng = np.random.default_rng(3)
    for n in [5, 11, 24, 31, 40, 64, 100, 333]:
        for _ in range(40):
            universe = np.unique(rng.integers(0, 2**63, 3 * n, np.uint64))
            a = rng.permutation(universe)[:n]
            out = rng.integers(0, n - sd.least_common(n) + 1)
            b = a[out:]  # as different as similar sets can be
            frequency = {int(s): int(rng.choice([2, 50, 101, 5000])) for s in a}
            known = []
            for one in (np.sort(a), np.sort(b)):
                head = one[: sd.head_size(len(one))]
                known.append(sd.signatures(len(one), head.view(np.int64), np.array([frequency[int(s)] for s in head])))
            assert np.intersect1d(*known).size
