"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A text longer than ``chunk_chars`` is cut into overlapping chunks that are dealt out
over the cluster.  Every chunk is pre-tokenised from its own start, which may lie
inside a pre-token; two neighbours are joined at the first place in their overlap
where both put a boundary, because from there on they agree.  Chunks whose
boundaries never meet (a very long run of letters, say) are joined as text and
encoded whole, so the ids always equal those of the undivided text.

A null text counts as empty.  Repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from .rowwise import append_columns

#: The split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Two characters between which every pre-tokeniser cuts, wherever it began: letters, digits and
#: punctuation of blocks whose characters have had the same class in every Unicode version for decades.
#: An apostrophe may belong to the letters after it.
CLASS_CHANGE = regex.compile(
    r"(?=[\x21-\u024f\u3000-\u303f\u3041-\u3094\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e]{2})"
    r"(?:\p{L}[^\s\p{L}]|\p{N}[^\s\p{N}]|[^\s\p{L}\p{N}'][\p{L}\p{N}])"
)

ENCODED = [StructField("ids", BinaryType()), StructField("decoded", BinaryType())]


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (one ``base64-token rank`` pair a line), read once per process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array(encoding.encode_ordinary(text), dtype="<u4")


def decode_bytes(ids: bytes, encoding: tiktoken.Encoding) -> bytes:
    """The bytes that ids, given as little-endian 32-bit integers, stand for."""
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def shared_boundaries(text: str, start: int, windows: list[tuple[int, int]], pattern: str) -> list[int]:
    """Positions in ``windows`` of the whole text where pre-tokenising ``text`` from ``start`` begins a pre-token.

    Only places with text on the left and white space, or another class of characters, on the
    right count: no look-ahead crosses them, so both sides can be encoded apart.
    """
    found = []
    for match in regex.compile(pattern).finditer(text):
        at = match.start()
        if at and any(a <= at + start < b for a, b in windows) and not text[at - 1].isspace():
            if text[at] in " \n\t\r" or CLASS_CHANGE.match(text, at - 1):
                found.append(at + start)
    return found


def encode_chunk(text: str, start: int, windows: list[tuple[int, int]], encoding: tiktoken.Encoding, pattern: str) -> tuple[np.ndarray, list[int], list[int]]:
    """Ids of one chunk, its boundaries in the overlaps, and the number of ids before each."""
    cuts = shared_boundaries(text, start, windows, pattern)
    edges = [0, *[c - start for c in cuts], len(text)]
    pieces = [_ids(encoding, text[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    before = np.cumsum([len(p) for p in pieces])[:-1].tolist()
    return np.concatenate(pieces), cuts, before


def join_chunks(chunks: list[tuple[np.ndarray, list[int], list[int]]]) -> np.ndarray | None:
    """Ids of the whole text from its chunks in order, or None where two neighbours never agree."""
    kept, begin = [], 0
    for (ids, cuts, before), (_, next_cuts, next_before) in zip(chunks, chunks[1:], strict=False):
        common = sorted(set(cuts) & set(next_cuts))
        if not common:
            return None
        end = before[bisect_left(cuts, common[0])]
        if end < begin:
            return None
        kept.append(ids[begin:end])
        begin = next_before[bisect_left(next_cuts, common[0])]
    return np.concatenate([*kept, chunks[-1][0][begin:]])


def _encode_long(docs: DataFrame, keep: list[str], ranks_path: str, pattern: str, chunk_chars: int, overlap: int) -> DataFrame:
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").alias("text"))
    row = packed.schema["row"]
    cut_fields = [StructField("text_key", StringType()), StructField("part", IntegerType()), StructField("start", LongType()), StructField("text", StringType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies: Counter[str] = Counter()  # repeated rows stay apart, under keys that a retried task makes again
        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                digest = hashlib.sha256(repr(batch.column(0)[i].as_py()).encode("utf-8", "surrogatepass") + text.encode()).hexdigest()
                copies[digest] += 1
                key = f"{TaskContext.get().partitionId()}-{digest}-{copies[digest]}"
                starts = range(0, max(1, len(text) - overlap), chunk_chars)  # no chunk that the one before it holds whole
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([batch.column(0).slice(i, 1)] * len(starts)),
                        pa.array([key] * len(starts)),
                        pa.array(range(len(starts)), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([text[s : s + chunk_chars + overlap] for s in starts]),
                    ],
                    names=["row", *[f.name for f in cut_fields]],
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path, pattern)
        for batch in batches:
            done = []
            for start, text in zip(batch.column("start").to_pylist(), batch.column("text").to_pylist(), strict=True):
                windows = [(start, start + overlap), (start + chunk_chars, start + chunk_chars + overlap)]
                done.append(encode_chunk(text, start, windows, encoding, pattern))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([d[0].tobytes() for d in done], pa.binary()),
                    pa.array([np.array(d[1], "<i8").tobytes() for d in done], pa.binary()),
                    pa.array([np.array(d[2], "<i8").tobytes() for d in done], pa.binary()),
                ],
                names=[*batch.schema.names, "ids", "cuts", "before"],
            )

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        columns = [table.column(c).to_pylist() for c in ("ids", "cuts", "before")]
        ids = join_chunks([(np.frombuffer(i, "<u4"), np.frombuffer(c, "<i8").tolist(), np.frombuffer(b, "<i8").tolist()) for i, c, b in zip(*columns, strict=True)])
        if ids is None:
            parts = table.column("text").to_pylist()
            ids = _ids(load_encoding(ranks_path, pattern), "".join([*(p[:chunk_chars] for p in parts[:-1]), parts[-1]]))
        decoded = decode_bytes(ids.tobytes(), load_encoding(ranks_path, pattern))
        return pa.table([table.column("row").slice(0, 1), pa.array([ids.tobytes()], pa.binary()), pa.array([decoded], pa.binary())], names=["row", "ids", "decoded"])

    encoded = [StructField(name, BinaryType()) for name in ("ids", "cuts", "before")]
    return (
        packed.mapInArrow(cut, StructType([row, *cut_fields]))
        .repartition("text_key", "part")
        .mapInArrow(encode, StructType([row, *cut_fields, *encoded]))
        .groupBy("text_key")
        .applyInArrow(join, StructType([row, *ENCODED]))
    )


def encode(
    docs: DataFrame, keep: list[str], ranks_path: str, pattern: str = SPLIT_PATTERN, chunk_chars: int = 50_000, overlap: int = 2_000
) -> DataFrame:
    """(row, ids, decoded): the ``keep`` columns of each row, the ids of its ``text`` and the bytes that these stand for.

    Ids are little-endian 32-bit integers.  Decoding them in the same step spares a second
    process with the vocabulary on every core.
    """
    if overlap > chunk_chars:
        raise ValueError("the overlap must not be longer than a chunk")

    def whole(texts: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(ranks_path, pattern)
        ids = [_ids(encoding, t or "").tobytes() for t in texts.to_pylist()]
        return [pa.array(ids, pa.binary()), pa.array([decode_bytes(i, encoding) for i in ids], pa.binary())]

    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = append_columns(docs.where(~is_long), keep, [F.col("text")], ENCODED, whole)
    return short.unionByName(_encode_long(docs.where(is_long), keep, ranks_path, pattern, chunk_chars, overlap))


def digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids and of the decoded bytes."""
    return encode(docs, ["doc_id"], ranks_path).select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, is_exact): token ids, and whether they decode to the text's own bytes."""
    sized = docs.select("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "text")
    decoded = encode(sized, ["doc_id", "lang", "source", "digest"], ranks_path)
    is_exact = (F.sha2("decoded", 256) == F.col("row.digest")).alias("is_exact")
    return decoded.select("row.doc_id", "row.lang", "row.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", is_exact)
