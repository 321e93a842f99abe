"""Language of documents and web pages by Bayesian fusion of several kinds of evidence.

* text: naive Bayes over hashed words and word edges, counted on all texts that declare
  their language, against a text of no language (every feature equally likely);
* the declared language: how often texts of each language declare it;
* the suffix of the address (such as ``de`` or ``com``): how common it is per language;
* the host: the languages of its other texts, smoothed towards those of its parent domain,
  and those towards all texts.

The first guess for every text comes from its words alone; grouped counts of these guesses
give the other three.  All are multiplied into a posterior.  A text is rejected if no known
language is likelier than none.  Null evidence counts as no evidence; a document without
any letter is rejected and gives no guess.  Known languages are all well-formed codes that
at least ``least_texts`` texts declare, however large the corpus is.  A text that declares
a rarer one, and is in no known language, is taken at its word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField

from .rowwise import append_columns, write_once
from .word_hashes import ASCII_PUNCTUATION, WHITE_SPACE, WordTable, slices, words

TABLE = WordTable(WHITE_SPACE + ASCII_PUNCTUATION + b"0123456789")
EDGES = (3, -3)
BUCKET_BITS = 16
UNKNOWN = "und"


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per part of a column: buckets of words and their edges, and the text each belongs to."""
    begin = 0
    for part in slices(texts):
        hashes, first = words(part, TABLE, EDGES)
        owner = np.broadcast_to(np.repeat(np.arange(len(part)), np.diff(first)), hashes.shape)
        known = hashes != 0
        yield (hashes[known] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), begin + owner[known]
        begin += len(part)


def language_code(declared: Column) -> Column:
    """The language in a declaration such as ``pt-BR``; empty if it is missing, malformed or names no language."""
    code = F.regexp_extract(F.lower(F.trim(declared)), "^([a-z]{2,8})(?:[-_]|$)", 1)
    return F.when(code.isin("und", "mul", "mis", "zxx"), "").otherwise(F.coalesce(code, F.lit("")))


def known_languages(declared: DataFrame, least_texts: int) -> list[str]:
    """Language codes (column ``declared``) of at least ``least_texts`` rows."""
    counts = declared.groupBy("declared").count()
    return [r.declared for r in counts.where(F.col("count") >= least_texts).orderBy("declared").collect()]


def text_model(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """Log probability of every bucket (row) per language, and under no language in the last column."""
    place = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << BUCKET_BITS, np.int64)
        for batch in batches:
            language = np.array([place[d] for d in batch.column(1).to_pylist()], np.int64)
            for buckets, owner in text_features(batch.column(0)):
                np.add.at(totals, (language[owner] << BUCKET_BITS) + buckets, 1)
        found = np.flatnonzero(totals)
        columns = [pa.array(found >> BUCKET_BITS, pa.int32()), pa.array(found & ((1 << BUCKET_BITS) - 1), pa.int32()), pa.array(totals[found])]
        yield pa.RecordBatch.from_arrays(columns, names=["language", "bucket", "n"])

    counts = np.zeros((1 << BUCKET_BITS, len(languages) + 1), np.float32)
    learned = texts.where(F.col("declared").isin(languages)).select("text", "declared")
    summed = learned.mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    language, bucket, n = (summed.column(name).to_numpy() for name in ("language", "bucket", "n"))
    counts[bucket, language] = n
    counts[:, -1] = 1
    # Features that a language never had must stay less likely in it than in none, however few its texts are.
    counts += 0.1 * np.minimum(1, counts.mean(axis=0))
    return np.log(counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32))


def text_evidence(model: np.ndarray, texts: pa.Array, most_features: float = 60.0) -> np.ndarray:
    """Log likelihood of each text per language, at most as sure as ``most_features`` features would be."""
    sums, n = np.zeros((len(texts), model.shape[1])), np.zeros(len(texts))
    step = max(1, (1 << 22) // model.shape[1])
    for buckets, owner in text_features(texts):
        n += np.bincount(owner, minlength=len(texts))
        for i in range(0, len(buckets), step):
            part = owner[i : i + step]
            starts = np.flatnonzero(np.diff(part, prepend=-1))  # of runs with the same owner
            np.add.at(sums, part[starts], np.add.reduceat(model[buckets[i : i + step]], starts, axis=0, dtype=np.float64))
    return sums * np.minimum(1.0, most_features / np.maximum(n, 1))[:, None]


def _shares(counts: DataFrame, keys: list[str], towards: DataFrame, strength: float, name: str) -> DataFrame:
    """Language shares per ``keys``, drawn towards the ``towards`` shares with the weight of ``strength`` texts."""
    total = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
    joined = counts.join(towards, [k for k in keys if k in towards.columns]) if set(keys) & set(towards.columns) else counts.crossJoin(F.broadcast(towards))
    return joined.select(*keys, F.zip_with("counts", "above", lambda n, p: (n + strength * p) / (total + strength)).alias(name))


def context_evidence(guesses: DataFrame, size: int, strength: float) -> DataFrame:
    """(declared, host, context): log probability per language of what surrounds a text.

    ``guesses`` counts texts by declared language, host, parent domain, suffix and the
    language guessed from the text (0 to ``size`` - 1; null, with a count of 0, for texts without a letter).
    """

    def counts(*keys: str) -> DataFrame:
        sums = [F.sum(F.when(F.col("guess") == i, F.col("n")).otherwise(0)).cast("double") for i in range(size)]
        return guesses.groupBy(*keys).agg(F.array(*sums).alias("counts"))

    whole = counts().where("counts[0] is not null")  # one row
    even = F.array(*[F.lit(1.0 / size)] * size)
    overall = whole.select(
        F.transform("counts", lambda n: (n + 1.0) / (F.aggregate("counts", F.lit(0.0), lambda a, b: a + b) + float(size))).alias("above")
    )
    parents = _shares(counts("parent"), ["parent"], overall, strength, "above")
    hosts = _shares(counts("parent", "host"), ["parent", "host"], parents, strength, "prior")

    def likelihoods(key: str) -> DataFrame:
        """How likely a language's texts have this value, up to a factor that all languages share; 1 where it is missing."""
        shares = _shares(counts(key), [key], overall, strength, "share").crossJoin(F.broadcast(overall))
        ratio = F.when(F.col(key) == "", F.transform(even, lambda _: F.lit(1.0))).otherwise(F.zip_with("share", "above", lambda share, p: share / p))
        return shares.select(key, ratio.alias(f"by_{key}"))

    return (
        guesses.select("declared", "host", "parent", "suffix")
        .distinct()
        .join(hosts, ["parent", "host"])
        .join(likelihoods("suffix"), "suffix")
        .join(likelihoods("declared"), "declared")
        .select(
            "declared",
            "host",
            F.zip_with(
                F.zip_with("prior", "by_suffix", lambda a, b: F.log(a) + F.log(b)),
                "by_declared",
                lambda a, b: a + F.log(b),
            ).alias("context"),
        )
    )


def identify(rows: DataFrame, keep: list[str], declared: Column, host: Column, least_texts: int = 5, strength: float = 20.0) -> DataFrame:
    """(row, language, confidence, is_known) for every row of ``rows``, from ``text`` and the evidence around it."""
    given = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"),  # null without a letter
        language_code(declared).alias("declared"),
        F.coalesce(F.lower(host), F.lit("")).alias("host"),
    )
    languages = known_languages(given.where("declared != ''"), least_texts)
    size = len(languages) + 1
    shared = rows.sparkSession.sparkContext.broadcast(text_model(given, languages))

    def guess(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(text_evidence(shared.value, texts).argmax(axis=1), pa.int32(), mask=texts.is_null().to_numpy(zero_copy_only=False))]

    dots = F.instr("host", ".") > 0
    guesses = (
        append_columns(given, ["declared", "host"], [F.col("text")], [StructField("guess", IntegerType())], guess)
        .groupBy("row.declared", "row.host", "guess")
        .agg(F.count("guess").alias("n"))
        .withColumn("parent", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.when(dots, F.substring_index("host", ".", -1)).otherwise(""))
    )
    context = write_once(context_evidence(write_once(guesses, "language-guesses"), size, strength), "language-context")

    def decide(texts: pa.Array, around: pa.Array, declared: pa.Array) -> list[pa.Array]:
        logs = text_evidence(shared.value, texts) + np.stack(around.to_numpy(zero_copy_only=False))
        silent = texts.is_null().to_numpy(zero_copy_only=False)
        logs[silent, :-1] = -np.inf
        chances = np.exp(logs - logs.max(axis=1, keepdims=True))
        best = chances.argmax(axis=1)
        names = np.array([*languages, UNKNOWN], object)[best]
        codes = declared.to_numpy(zero_copy_only=False)
        unlearned = ~silent & (best == len(languages)) & (codes != "") & ~np.isin(codes, languages)
        names[unlearned] = codes[unlearned]
        return [pa.array(names, pa.string()), pa.array(chances.max(axis=1) / chances.sum(axis=1)), pa.array(names != UNKNOWN)]

    fields = [StructField("language", StringType()), StructField("confidence", DoubleType()), StructField("is_known", BooleanType())]
    found = append_columns(given.join(context, ["declared", "host"]), ["row"], [F.col("text"), F.col("context"), F.col("declared")], fields, decide)
    return found.select("row.row", "language", "confidence", "is_known")


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document; its source stands for the host."""
    return identify(docs, ["doc_id"], F.col("lang"), F.col("source")).select("row.doc_id", "language", "confidence", F.col("is_known").alias("kept"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents in a known language, with all their columns."""
    return identify(docs, docs.columns, F.col("lang"), F.col("source")).where("is_known").select("row.*")


def page_languages(pages: DataFrame) -> DataFrame:
    """Language of every web page, from its text, its html element, and its address."""
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"(?s)<[^>]*>", " ")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-zA-Z-]+)", 1), F.lit(""))
    host = F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit(""))
    read = pages.select("page_id", visible.alias("text"), declared.alias("declared"), host.alias("host"))
    return identify(read, ["page_id"], F.col("declared"), F.col("host")).select("row.page_id", "language", "confidence", F.col("is_known").alias("kept"))
