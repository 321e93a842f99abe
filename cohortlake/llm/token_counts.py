"""Token counts of whole texts without building their token ids.

Byte-level BPE never merges across pre-tokens, so a text has as many tokens as its
pre-tokens have pieces.  A first pass gathers the distinct pre-tokens of all texts, and
each is cut into pieces once.  A second pass joins these piece counts to the pre-token
frequencies of every document and sums.  The commonest pre-tokens, a bounded number of
short strings, are sent to every task and joined there; only the rare ones are shuffled,
so no join key holds more than a small part of the rows.

A null text counts as empty, repeated rows give repeated results, and an empty table
gives an empty one.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField
from tokenizers import Tokenizer, pre_tokenizers

from .rowwise import append_columns, write_once

#: The split pattern of byte-level BPE tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Scripts whose characters have had the same class in every Unicode version for decades.
SETTLED = regex.compile(r"[\x00-ɏ‐-‧‰-⁞€]*+")
#: Longest pre-token, in characters, that is sent to every task.
SHORT = 256


class PieceCounter:
    """Counts the tokens of texts as the tokenizer file's library would, without added begin or end tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are busy with other tasks
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE files without a normalizer or an added space are supported")
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in the text around them are not supported")
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.pattern = regex.compile(SPLIT_PATTERN)

    def pre_tokens(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self.pattern.findall(text)
        return [text[a:b] for _, (a, b) in self.split.pre_tokenize_str(text)]

    def split_text(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and how many added tokens stand in it."""
        if self.added is None or not self.added.search(text):
            return self.pre_tokens(text), 0
        parts = self.added.split(text)
        return [p for part in parts for p in self.pre_tokens(part)], len(parts) - 1

    def pieces(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch(pre_tokens, add_special_tokens=False)))


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def piece_table(docs: DataFrame, tokenizer_path: str, held: int = 200_000) -> DataFrame:
    """(pre_token, occurrences, pieces) of every distinct pre-token in the texts of ``docs``.

    A task adds up occurrences for at most ``held`` pre-tokens (and those of one more text)
    before it passes them on.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, found = piece_counter(tokenizer_path), Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(counter.split_text(text.as_py())[0])
                if len(found) >= held:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["pre_token", "occurrences"])
                    found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["pre_token", "occurrences"])

    def cut(pre_tokens: pa.Array) -> list[pa.Array]:
        return [pa.array(piece_counter(tokenizer_path).pieces(pre_tokens.to_pylist()), pa.int64())]

    texts = docs.select("text").where("text is not null")
    distinct = texts.mapInArrow(gather, "pre_token string, occurrences long").groupBy("pre_token").agg(F.sum("occurrences").alias("occurrences"))
    return append_columns(distinct, ["pre_token", "occurrences"], [F.col("pre_token")], [StructField("pieces", LongType())], cut).select("row.*", "pieces")


def most_frequent(table: DataFrame, most: int) -> DataFrame:
    """(pre_token, pieces) of the most frequent short pre-tokens, never more than ``most``.

    They are cut off between levels of frequency, twelfths of a doubling apart, so only the
    sizes of the levels are gathered to find the cut.
    """
    short = table.where(F.length("pre_token") <= SHORT).select("pre_token", "pieces", F.floor(F.log2("occurrences") * 12).alias("level"))
    total, cut = 0, None
    for r in sorted(short.groupBy("level").count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        cut = r.level
    return short.where(F.col("level") >= F.lit(cut)).select("pre_token", "pieces")


def count_tokens(docs: DataFrame, keep: list[str], tokenizer_path: str, common: int = 100_000) -> DataFrame:
    """(row, n_tokens, n_distinct_pre_tokens) per row of ``docs``, from its ``text``.

    At most ``common`` pre-tokens, the most frequent, are joined in the tasks that read the texts.
    """
    table = write_once(piece_table(docs, tokenizer_path), "piece-counts")
    shared = docs.sparkSession.sparkContext.broadcast({r.pre_token: r.pieces for r in most_frequent(table, common).collect()})

    def count(texts: pa.Array) -> list[pa.Array]:
        counter, known = piece_counter(tokenizer_path), shared.value
        sums, distinct, rare, times = [], [], [], []
        for text in texts:
            pre_tokens, added = counter.split_text(text.as_py() or "")
            found = Counter(pre_tokens)
            pieces = [known.get(p, 0) for p in found]
            sums.append(sum(map(mul, pieces, found.values())) + added)
            distinct.append(len(found))
            rare.append([p for p, n in zip(found, pieces, strict=True) if not n])
            times.append([found[p] for p in rare[-1]])
        return [pa.array(sums, pa.int64()), pa.array(distinct, pa.int64()), pa.array(rare, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))]

    fields = [
        StructField("n_common", LongType()),
        StructField("n_distinct_pre_tokens", LongType()),
        StructField("rare", ArrayType(StringType())),
        StructField("times", ArrayType(LongType())),
    ]
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), "text", F.monotonically_increasing_id().alias("number"))
    # Written once, so that the row numbers stay the same for both sides of the last join.
    counted = write_once(append_columns(numbered, ["kept", "number"], [F.col("text")], fields, count), "token-counts").select("row.*", *[f.name for f in fields])
    rare = (
        counted.select("number", F.inline(F.arrays_zip("rare", "times")))
        .join(table.select(F.col("pre_token").alias("rare"), "pieces"), "rare")
        .groupBy("number")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("n_rare"))
    )
    return counted.drop("rare", "times").join(rare, "number", "left").select(
        F.col("kept").alias("row"), (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_tokens"), "n_distinct_pre_tokens"
    )


def document_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed a context of ``limit``."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, ["doc_id", "n_bytes"], tokenizer_path).select(
        "row.doc_id", "row.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_distinct_pre_tokens"
    )
