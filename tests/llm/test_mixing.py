"""Source mixing against tilts found by bisection, on documents made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from cohortlake.llm import mixing

SCHEMA = "doc_id long, text string, source string, length string, tilt string, part string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(int(rng.expovariate(0.05)))), rng.choice("aabc") if i % 9 else None) for i in range(900)]
    texts += [(900 + i, "\t one  two\n three ", "a") for i in range(300)]  # many of one length
    texts += [(2000, None, "a"), (2001, "", "b"), (2002, " \n", None), (2003, "x " * 4000, "c"), (2004, "", "silent")]
    return [(*row, "l", "t", "p") for row in texts]


def _bisect(lengths, target):
    mean = sum(lengths) / len(lengths)
    low, high = -200.0, 200.0
    for _ in range(200):
        tilt = (low + high) / 2
        given = sum(n * min(2.0, math.exp(min(700, tilt * n / mean))) for n in lengths)
        low, high = (tilt, high) if given < target else (low, tilt)
    return {n: min(2.0, math.exp(min(700, tilt * n / mean))) for n in lengths}


def test_rates_and_copies_meet_the_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    lengths = {r[0]: len((r[1] or "").split()) for r in rows}
    sources = {r[0]: r[2] for r in rows}
    assert sorted(r.doc_id for r in got) == sorted(lengths)
    sizes = {s: sum(lengths[d] for d in lengths if sources[d] == s) for s in set(sources.values())}
    weight = dict(zip(["a", "b", "c", "silent", None], [5, 2, 1, 5, 2]))
    targets, full = {}, set()
    while True:  # share by weight; what is above twice a source's size goes to the others
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        targets = {s: 2 * sizes[s] if s in full else rest * w / free for s, w in weight.items()}
        above = {s for s in targets if targets[s] >= 2 * sizes[s]} - full
        if not above:
            break
        full |= above
    for source, target in targets.items():
        mine = [r for r in got if sources[r.doc_id] == source]
        assert all(r.size == lengths[r.doc_id] and r.source_size == sizes[source] for r in mine)
        assert all(r.target == pytest.approx(target) and r.taken == r.size * r.copies and abs(r.copies - r.rate) < 1 for r in mine)
        assert sum(r.taken for r in mine) == pytest.approx(target, abs=10)
        if 0 < target < 2 * sizes[source]:
            rates = _bisect([r.size for r in mine if r.size], target)
            assert all(r.rate == pytest.approx(rates[r.size], abs=1e-4) for r in mine if r.size)


def test_a_second_run_agrees(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    first = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.orderBy("text").repartition(7)).collect()
    assert sorted(first) == sorted(again)


def test_empty_and_silent_corpora(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    silent = mixing.mix_sources(docs.where("doc_id in (2000, 2001, 2004)")).collect()
    assert [(r.size, r.target, r.taken) for r in silent] == [(0, 0.0, 0)] * 3


def test_repeated_rows_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", "", "", "")] * 4 + [(None, "a b", None, "", "", "")], SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == 5 and sum(r.taken for r in got) == pytest.approx(21, abs=3)
