"""Mixing sources to target weights by entropy balancing.

Every source is to give a certain number of words.  Among all ways to weight its documents
so that they add up to that target, the one closest to the original corpus (least relative
entropy, no document taken more than ``most_copies`` times) gives a document of length n the rate

    min(most_copies, exp(tilt * n / mean length))

with one tilt per source.  The tilts solve a convex dual problem.  Newton steps find them for
all sources at once: each is one grouped sum over the distinct document lengths of a source.
A bracket around every tilt catches steps that go astray.

Rates become whole copies by rounding their running sum, from short to long documents of a
source, so the words taken miss the target by less than one document; a few documents that fit
into the rest are then rounded the other way.  Which documents of a length get the extra copy
depends on their ids alone.  The sums that decide are exact decimals, so a second run gives the
same copies.

A null source is a source of its own.  Null and empty texts have length 0 and add no words.
Equal rows are interchangeable.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import number_rows
from .rowwise import write_once

SPACE = r"[\x20\x09-\x0D]+"
EXACT = "decimal(38,6)"
#: Lengths with more than one in so many of all documents are dealt to several tasks.
PARTS = 1024
MOST_STEPS = 80
TOLERANCE = 1e-6
SETTLING_PASSES = 4


def document_lengths(docs: DataFrame) -> DataFrame:
    """(doc_id, source, length): the number of words in every whole text."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")
    return docs.select("doc_id", "source", F.size(words).cast("long").alias("length"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """``sources`` (source, source_size) with the words that each is to give, as ``target``.

    Sources in the order of their names, null last, take the ``weights`` in turn.  They share
    ``share`` times all words by weight; what a source cannot give goes to the others, by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    in_order = number_rows(sources, [F.col("source").asc_nulls_last()], "number")
    weighted = write_once(in_order.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_copies), "source-weights")
    level = None  # words per unit of weight
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= F.col("most")
        sums = weighted.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("most"))).alias("given"),
            F.sum(F.when(~full, F.col("weight")).cast(EXACT)).alias("free"),
        ).first()
        before, level = level, level if not sums.free else (share * sums.words - (sums.given or 0)) / float(sums.free)
        if level == before:
            return weighted.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * (level or 0.0)).alias("target"))


def _rate(most_copies: int) -> Column:
    tilted = F.least(F.lit(float(most_copies)), F.exp(F.col("tilt") * F.col("length") / F.col("mean")))
    return F.when(F.col("target") >= F.col("source_size") * most_copies, F.lit(float(most_copies))).otherwise(tilted)


def balance(lengths: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``targets`` with the mean length and the ``tilt`` that makes each source meet its target.

    ``lengths`` holds (source, length, n_docs).  A source whose target is all that it can give
    needs no tilt.
    """
    means = lengths.where("length > 0").groupBy(F.col("source").alias("of")).agg((F.sum(F.col("length") * F.col("n_docs")) / F.sum("n_docs")).alias("mean"))
    none = F.lit(None).cast("double")
    start = targets.join(means, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    tilts = write_once(start.select("*", F.lit(0.0).alias("tilt"), none.alias("low"), none.alias("high"), none.alias("miss")), "tilts")
    words = F.col("length") * F.col("n_docs") * _rate(most_copies)
    slope = F.when(_rate(most_copies) < most_copies, words * F.col("length") / F.col("mean")).otherwise(0.0)
    grouped = lengths.where("length > 0").withColumnRenamed("source", "of")
    for _ in range(MOST_STEPS):
        sums = (
            grouped.join(tilts, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", "source_size", "target", "mean", "tilt", "low", "high")
            .agg(F.sum(words.cast(EXACT)).cast("double").alias("taken"), F.sum(slope.cast(EXACT)).cast("double").alias("slope"))
        )
        bracket = sums.withColumn("low", F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))).withColumn(
            "high", F.when(F.col("taken") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        )
        newton = F.when(F.col("slope") > 0, F.col("tilt") + (F.col("target") - F.col("taken")) / F.col("slope"))
        inside = F.coalesce(newton > F.col("low"), F.lit(True)) & F.coalesce(newton < F.col("high"), F.lit(True)) & newton.isNotNull()
        middle = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("high") * 2 - 1, F.col("low") * 2 + 1)
        miss = F.when(F.col("target") < F.col("source_size") * most_copies, F.abs(F.col("taken") - F.col("target")) / F.col("target")).otherwise(0.0)
        near = miss <= TOLERANCE
        stepped = bracket.select(
            "source", "source_size", "target", "mean", F.when(near, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"), "low", "high", miss.alias("miss")
        )
        tilts = write_once(stepped, "tilts")
        if (tilts.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            break
    return tilts


def settle_rest(cells: DataFrame) -> DataFrame:
    """Round some documents the other way, so that the words taken come closer to the target.

    ``extra`` says how many of the ``n_docs`` of a length are rounded up.  Each pass changes the
    longest documents that still fit into what is missing or too much, which at least halves it.
    """
    source = Window.partitionBy("source")
    longest_first = source.orderBy(F.desc("length"), "part").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("length") * (F.floor("rate") * F.col("n_docs") + F.col("extra"))
    for _ in range(SETTLING_PASSES):
        free = F.when(F.col("rest") > 0, F.when(F.col("rate") > F.floor("rate"), F.col("n_docs") - F.col("extra")).otherwise(0)).otherwise(F.col("extra"))
        fits = F.col("length").between(1, F.abs("rest"))
        cells = (
            cells.withColumn("rest", F.col("target") - F.sum(words).over(source))
            .withColumn("free", F.when(fits, free).otherwise(0))
            .withColumn("earlier", F.coalesce(F.sum(F.col("free") * F.col("length")).over(longest_first), F.lit(0)))
            .withColumn("turned", F.when(fits, F.greatest(F.lit(0), F.least(F.col("free"), F.floor((F.abs("rest") - F.col("earlier")) / F.col("length"))))).otherwise(0))
            .withColumn("extra", F.col("extra") + F.signum("rest").cast("int") * F.col("turned"))
            .drop("rest", "free", "earlier", "turned")
        )
    return cells


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """Every document (doc_id, text, source) with the copies of it that the mix takes.

    Returns doc_id, its ``size`` in words, ``source_size`` and ``target`` of its source, the
    words ``taken`` (size times copies), ``copies`` and the ``rate`` that they were rounded from.
    """
    measured = write_once(document_lengths(docs), "document-lengths")
    lengths = write_once(measured.groupBy("source", "length").agg(F.count(F.lit(1)).alias("n_docs")), "length-counts")
    sources = lengths.groupBy("source").agg(F.sum(F.col("length") * F.col("n_docs")).alias("source_size"))
    targets = source_targets(sources, weights, share, most_copies)
    tilts = balance(lengths, targets, most_copies).select(F.col("source").alias("of"), "mean", "tilt")

    # Fewer than PARTS lengths are that frequent, so this table is small at any size of the corpus.
    total = lengths.agg(F.sum("n_docs")).first()[0] or 0
    frequent = lengths.where(F.col("n_docs") * PARTS > total).select(
        F.col("source").alias("of"), F.col("length").alias("long"), F.ceil(F.col("n_docs") * PARTS / F.lit(float(total or 1))).alias("parts")
    )
    same = F.col("source").eqNullSafe(F.col("of"))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    dealt = measured.join(F.broadcast(frequent), same & (F.col("length") == F.col("long")), "left").select("doc_id", "source", "length", part.alias("part"))

    rated = (
        dealt.groupBy("source", "length", "part")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .join(targets.withColumnRenamed("source", "of"), same)
        .drop("of")
        .join(tilts, same, "left")
        .withColumn("rate", F.coalesce(_rate(most_copies), F.lit(1.0)))
    )
    by_length = Window.partitionBy("source").orderBy("length", "part")
    due = F.floor(F.sum((F.col("rate") - F.floor("rate")) * F.col("n_docs")).over(by_length.rowsBetween(Window.unboundedPreceding, 0)) + 0.5)
    extra = F.col("due") - F.coalesce(F.lag("due").over(by_length), F.lit(0))
    rounded = settle_rest(rated.withColumn("due", due).withColumn("extra", extra))
    cells = rounded.select(
        F.col("source").alias("of"), F.col("length").alias("long"), F.col("part").alias("in_part"), "source_size", "target", "rate", "extra"
    )
    place = F.row_number().over(Window.partitionBy("source", "length", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    copies = (F.floor("rate") + (F.col("place") <= F.col("extra")).cast("int")).cast("int")
    return (
        dealt.withColumn("place", place)
        .join(cells, same & (F.col("length") == F.col("long")) & (F.col("part") == F.col("in_part")))
        .select("doc_id", F.col("length").alias("size"), "source_size", "target", (F.col("length") * copies).alias("taken"), copies.alias("copies"), "rate")
    )
