"""Byte-level BPE encoding and decoding of whole corpora.

Texts are cut into words at places where the tokenizer's split pattern always cuts too,
so a text's ids are its words' ids in order. Each block of texts asks for its distinct
words; all blocks' words meet in buckets, where each distinct word of the corpus is
encoded once; the ids go back to the blocks and are put together by the words' positions.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.llm.arrays import gather_spans, span_names, text_slices
from solarchive.llm.lookups import bucket_count, by_bucket, meet, squeeze, text_bytes, unsqueeze, unsqueezed, with_blocks, with_squeezed_text

#: The split pattern of the rank files' vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands between packed words; UTF-8 never holds this byte.
BETWEEN = b"\xff"

#: First bytes of characters before which a space is a safe cut: visible ASCII, and lead
#: bytes of which no character is white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False


@lru_cache(maxsize=1)
def _ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ids from a file of base64 tokens and ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes, pattern: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(rank_file), special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes one after the other, and each id's start and end there."""
    ranks = _ranks(rank_file)
    spans, at, parts = np.zeros((max(ranks.values()) + 1, 2), np.int64), 0, []
    for token, rank in ranks.items():
        spans[rank] = at, at + len(token)
        at += len(token)
        parts.append(token)
    return np.frombuffer(b"".join(parts), np.uint8), spans


def _words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at each row's start and at a space before a visible character. Empty rows have none."""
    begins = np.zeros(len(data), bool)
    begins[:-1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
    full = offsets[:-1] < offsets[1:]
    begins[offsets[1:][full] - 1] = False
    begins[offsets[:-1][full]] = True
    return np.flatnonzero(begins)


def _named_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice: its bytes, its words' starts and names, and the number of words before each row."""
    for _, data, offsets in text_slices(texts):
        starts = _words(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        yield data, starts, span_names(data, starts, ends), np.searchsorted(starts, offsets)


def _decoded(ids: Iterable[bytes | None], rank_file: bytes) -> pa.Array:
    """The bytes that each row's ids stand for."""
    data, spans = _token_bytes(rank_file)
    places = (spans[np.frombuffer(x or b"", "<u4")] for x in ids)
    return pa.array([gather_spans(data, x[:, 0], x[:, 1])[0].tobytes() for x in places], pa.binary())


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT, decoded: bool = False) -> DataFrame:
    """`doc_id` and `ids` of each row: its text's ids as little-endian unsigned 32-bit integers.

    With `decoded`, the tasks that put the ids together also decode them again, as `decode` does.

    `rank_file` holds the lines of a `.tiktoken` file and `pattern` the split pattern of its
    vocabulary, which must cut before a space that a visible character follows. No special
    tokens are recognised. Null and empty texts have no ids, repeated rows get equal ones, and
    columns other than `doc_id` and `text` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = text_bytes(rows)
    texts = with_squeezed_text(with_blocks(rows, size)).groupBy("block")
    buckets = bucket_count(size / 15)

    def ask(rows: pa.Table) -> pa.Table:
        names, words = np.zeros(0, np.uint64), np.zeros(0, object)
        for data, starts, found, _ in _named_words(unsqueezed(rows.column("text"))):
            own, first = np.unique(found, return_index=True)
            new = ~np.isin(own, names, assume_unique=True)
            raw, ends = data.tobytes(), np.append(starts[1:], len(data))
            first = first[new]
            added = np.empty(len(first), object)
            added[:] = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            names, words = np.concatenate([names, own[new]]), np.concatenate([words, added])
        order = np.argsort(names)
        words = words[order]
        parts = [(bucket, squeeze(BETWEEN.join(words[part]))) for bucket, part in by_bucket(names[order], buckets)]
        block = rows.column("block")[0].as_py()
        return pa.table({"block": pa.array([block] * len(parts), pa.int32()), "bucket": pa.array([b for b, _ in parts], pa.int32()), "keys": pa.array([k for _, k in parts], pa.binary())})

    def answer(packed: list[bytes]) -> list[bytes]:
        encoding = _encoding(rank_file, pattern)
        asked = [unsqueeze(x).split(BETWEEN) for x in packed]
        distinct = set().union(*asked)
        known = {w: np.array(encoding.encode_ordinary(w.decode("utf-8", "replace")), "<u4").tobytes() for w in distinct}
        out = []
        for words in asked:
            ids = [known[w] for w in words]
            counts = np.array([len(x) // 4 for x in ids], "<u4")
            out.append(squeeze(int(len(ids)).to_bytes(4, "little") + counts.tobytes() + b"".join(ids)))
        return out

    def join(rows: pa.Table, answers: pa.Table) -> pa.Table:
        slices = list(_named_words(unsqueezed(rows.column("text"))))
        names = np.unique(np.concatenate([np.unique(x[2]) for x in slices])) if slices else np.zeros(0, np.uint64)
        by_place = dict(zip(answers.column("bucket").to_pylist(), answers.column("answer"), strict=True))
        counts, ids = [], []
        for bucket, _ in by_bucket(names, buckets):
            raw = unsqueeze(by_place[bucket].as_py())
            n = int.from_bytes(raw[:4], "little")
            counts.append(np.frombuffer(raw, "<u4", n, 4))
            ids.append(np.frombuffer(raw, "<u4", offset=4 + 4 * n))
        ends = np.cumsum(np.concatenate(counts), dtype=np.int64) if counts else np.zeros(0, np.int64)
        starts, ids = np.concatenate([[0], ends])[:-1], np.concatenate(ids) if ids else np.zeros(0, "<u4")
        out = []
        for _, _, found, before in slices:
            place = np.searchsorted(names, found)
            own, at = gather_spans(ids, starts[place], ends[place])
            raw, edges = own.astype("<u4").tobytes(), (4 * at[before]).tolist()
            out += [raw[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        found = {"doc_id": rows.column("doc_id"), "ids": pa.array(out, pa.binary())}
        return pa.table(found | {"decoded": _decoded(out, rank_file)} if decoded else found)

    answers = meet(texts.applyInArrow(ask, "block int, bucket int, keys binary"), answer)
    return texts.cogroup(answers.groupBy("block")).applyInArrow(join, "doc_id long, ids binary" + ", decoded binary" * decoded)


def decode(rows: DataFrame, rank_file: bytes) -> DataFrame:
    """Adds `decoded`: the bytes of the ids in column `ids`, by the vocabulary's table of token bytes.

    Null counts as no ids. Ids that the vocabulary lacks raise an error. A column already
    named `decoded` is replaced.
    """
    kept = rows.drop("decoded")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _decoded((x.as_py() for x in batch.column("ids")), rank_file)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(add, kept.limit(0).withColumn("decoded", F.lit(None).cast("binary")).schema)
