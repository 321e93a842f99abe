"""Learned quality rules: an ordered list of threshold conditions that reject documents.

Every document gets a few interpretable statistics.  Rules are learned by sequential
covering over the statistics of all labelled documents: a rule grows by the threshold
with the greatest information gain on two thirds of them, loses its last conditions
while that improves it on the other third, and is kept if most of what it rejects there
is labelled poor; then the documents it covers are set aside and the next rule is grown.
All counting is done by Spark aggregates; the rules come out as SQL conditions that make
one ordered conditional expression.

Words are runs of characters other than ASCII white space.  Null and empty texts have no
words and fail the base rules.  With labels of one kind only, no rule is learned.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rowwise import write_once

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: Shares that rules set thresholds on, as SQL over the columns of ``text_statistics``.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def _removed(pattern: str) -> Column:
    return F.length(F.regexp_replace("text", pattern, "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id and counts) of every document, computed from the whole text by SQL functions."""
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed(r"[^#*$%&|<>]+").alias("n_symbols"),
        _removed(r"[^A-Z]+").alias("n_capitals"),
        _removed(r"[^!|?]+").alias("n_marks"),
        F.expr(r"filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.expr(
            f"case when size(words) > {WINDOW} then transform(sequence(0, size(words) - {WINDOW}), "
            f"i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))})) else array() end"
        ).alias("windows"),
    )
    # Only a text with a repeated window needs its windows sorted, which puts equal ones side by side.
    in_order = counted.withColumn(
        "in_order",
        F.expr(
            "case when size(array_distinct(windows)) < size(windows) "
            "then sort_array(transform(windows, (window, place) -> struct(window, place))) end"
        ),
    )
    repeated = in_order.withColumn(
        "repeated",
        F.expr(
            "sort_array(transform(filter(transform(in_order, (w, i) -> struct(w.place as place, "
            "(i > 0 and in_order[greatest(i - 1, 0)].window = w.window) or "
            "(i < size(in_order) - 1 and in_order[least(i + 1, size(in_order) - 1)].window = w.window) as twice)), w -> w.twice), w -> w.place))"
        ),
    )
    # Each repeated window adds the words that the one before it did not reach.
    covered = F.expr(
        f"coalesce(aggregate(repeated, named_struct('n', 0, 'last', -{WINDOW}), "
        f"(seen, place) -> named_struct('n', seen.n + least({WINDOW}, place - seen.last), 'last', place), seen -> seen.n), 0)"
    )
    return repeated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        "n_capitals",
        "n_marks",
        F.size("lines").cast("long").alias("n_lines"),
    )


def _counts(rows: DataFrame, conditions: list[str]) -> list[tuple[int, int]]:
    """(poor, good) labelled rows that meet each condition, in one pass."""
    sums = [F.sum(F.when(F.expr(f"({c}) and poor = {y}"), 1).otherwise(0)) for c in conditions for y in (1, 0)]
    found = [int(n or 0) for n in rows.agg(*sums).first()]
    return list(zip(found[::2], found[1::2], strict=True))


def _gain(poor: int, good: int, all_poor: int, all_good: int) -> float:
    if not poor:
        return 0.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(all_poor / (all_poor + all_good)))


def _with_margins(poor: DataFrame, conditions: list[str]) -> str:
    """The conditions with every threshold moved half-way to the nearest poor document they cover."""
    parts = [c.split(" ") for c in conditions]
    covered = reduce(DataFrame.where, conditions, poor)
    nearest = covered.agg(*[(F.min if sign == ">" else F.max)(feature) for feature, sign, _ in parts]).first()
    return " and ".join(
        f"{feature} {sign} {(float(value.rstrip('D')) + (float(value.rstrip('D')) if near is None else near)) / 2!r}D"
        for (feature, sign, value), near in zip(parts, nearest, strict=True)
    )


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, cuts: int = 16, least_precision: float = 0.8) -> list[str]:
    """Ordered SQL conditions that mark poor documents, from (doc_id, FEATURES, poor 0/1) rows."""
    grow = "pmod(xxhash64(doc_id), 3) > 0"
    quantiles = [i / cuts for i in range(1, cuts)]
    marks = labelled.agg(
        *[F.percentile_approx(f, quantiles, 10_000).alias(f"{f}_all") for f in FEATURES],
        *[F.percentile_approx(F.when(F.col("poor") == 1, F.col(f)), quantiles, 10_000).alias(f"{f}_poor") for f in FEATURES],
    ).first()
    tests = []  # those that reject fewer documents later, as the last of equally good tests is taken
    for feature in FEATURES:
        values = sorted({*(marks[f"{feature}_all"] or ()), *(marks[f"{feature}_poor"] or ())})
        tests += [f"{feature} > {v!r}D" for v in values] + [f"{feature} <= {v!r}D" for v in reversed(values)]
    rules: list[str] = []
    while tests and len(rules) < most_rules:
        left = reduce(lambda rows, rule: rows.where(f"not ({rule})"), rules, labelled)
        growing, pruning = left.where(grow), left.where(f"not ({grow})")
        conditions: list[str] = []
        poor, good = _counts(growing, ["true"])[0]
        while poor and good and len(conditions) < most_conditions:
            found = _counts(reduce(DataFrame.where, conditions, growing), tests)
            best = max(range(len(tests)), key=lambda i: (_gain(*found[i], poor, good), i))
            if _gain(*found[best], poor, good) <= 0:
                break
            conditions.append(tests[best])
            poor, good = found[best]
        if not conditions:
            break
        shorter = [" and ".join(conditions[:n]) for n in range(1, len(conditions) + 1)]
        worth = [((p - n) / (p + n) if p + n else -1.0, p) for p, n in _counts(pruning, shorter)]
        best = max(range(len(shorter)), key=lambda i: (worth[i], -i))
        if worth[best][0] < 2 * least_precision - 1:
            break
        rules.append(_with_margins(left.where("poor = 1"), conditions[: best + 1]))
    return rules


def first_rule(rules: list[str]) -> Column:
    """The first rule a row meets, as its text, or null."""
    chain = F.lit(None).cast("string")
    for rule in reversed(rules):
        chain = F.when(F.expr(rule), F.lit(rule)).otherwise(chain)
    return chain


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's statistics, whether it fails the base rules, and whether it is kept."""
    statistics = write_once(text_statistics(docs), "text-statistics").selectExpr("*", *[f"{sql} as {name}" for name, sql in FEATURES.items()])
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg((1 - F.min("quality")).alias("poor"))
    rules = learn_rules(write_once(statistics.join(known, "doc_id"), "labelled-statistics"))
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (
        statistics.withColumn("base_failed", base_failed)
        .withColumn("rule", first_rule(rules))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
        )
    )
