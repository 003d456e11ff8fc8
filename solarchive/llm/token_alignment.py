"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers see a text with one space in front: a byte-level BPE vocabulary (A) and a
sentencepiece model (B), whose tokens stand for byte strings. A group is a shortest stretch
in which both sides cover the same bytes, and the last tokens of its two sides are linked.

Most stretches are one to one, so the token ends of both sides are equal at a constant shift
of their indices. Probes of doubling length compare them and jump over such a stretch; where
it ends, the smaller end moves on until both meet again, which gives the next shift.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarchive.llm.arrays import gather_spans
from solarchive.llm.byte_bpe import SPLIT, _encoding, _ranks
from solarchive.llm.lookups import squeeze, unsqueeze

#: What sentencepiece writes for a space.
SPACE = "▁"

#: Characters of text encoded at once, about. Texts are cut only where both tokenizers always cut.
CHUNK_CHARS = 200_000
_CUT = re.compile(r"(?<=\S) (?=\S)")

#: Texts summed up at once.
ROWS = 64


class Alignment(NamedTuple):
    """One text's token ids on both sides, and how many of them each group holds."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


class Vocabulary(NamedTuple):
    """All tokens' bytes one after the other, and where each id's begin and end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        ends = np.cumsum([len(x) for x in tokens])
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], ends[:-1]]), ends)

    def spell(self, ids: np.ndarray) -> tuple[bytes, list[int]]:
        """The ids' bytes, and where each id ends in them."""
        data, offsets = gather_spans(self.data, self.starts[ids], self.ends[ids])
        return data.tobytes(), offsets[1:].tolist()


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> tuple[object, Vocabulary]:
    """The model's processor and vocabulary."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError("the model has tokens that reach over a space, so long texts can't be cut")
    return processor, Vocabulary.of([bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])


@lru_cache(maxsize=1)
def _tokens(rank_file: bytes) -> Vocabulary:
    ranks = _ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary.of(tokens)


def _chunks(text: str) -> Iterator[str]:
    """The text cut at single spaces between visible characters; these spaces are left out."""
    start = 0
    while cut := _CUT.search(text, start + CHUNK_CHARS):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The indices in `a` and in `b` of all values that both hold. Both ascend and have the same last value."""
    i = j = 0
    n, runs = len(a), []
    while i < n:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        first, shift, step = i, j - i, 1
        i += 1
        while i < n and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1 and i < n:
            step //= 2
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        i = min(i, n)
        j = i + shift
        runs.append((first, i - first, shift))
    first, length, shift = np.array(runs, np.int64).reshape(-1, 3).T
    before = np.cumsum(length) - length
    at = np.repeat(first - before, length) + np.arange(length.sum())
    return at, at + np.repeat(shift, length)


def align(text: str | None, rank_file: bytes, model: bytes) -> Alignment | None:
    """One text's alignment; None if it is null or empty, or if a side's tokens don't join to a space and the text."""
    if not text:
        return None
    encoding, tokens, (processor, pieces), parts = _encoding(rank_file, SPLIT), _tokens(rank_file), _pieces(model), []
    for chunk in _chunks(text):
        a_ids, b_ids = encoding.encode_to_numpy(f" {chunk}", disallowed_special=()), np.array(processor.encode(chunk))
        (a_bytes, a_ends), (b_bytes, b_ends) = tokens.spell(a_ids), pieces.spell(b_ids)
        if not a_bytes == b_bytes == f" {chunk}".encode():
            return None
        at_a, at_b = common_ends(a_ends, b_ends)
        parts.append([x.astype("<u4") for x in (a_ids, b_ids, np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1))])
    return Alignment(*map(np.concatenate, zip(*parts, strict=True)))


def _pack(found: Alignment) -> bytes:
    return squeeze(np.concatenate([[len(x) for x in found], *found]).astype("<u4").tobytes())


def unpack(packed: bytes) -> Alignment:
    """The alignment that a row of `align_documents` holds."""
    values = np.frombuffer(unsqueeze(packed), "<u4")
    return Alignment(*np.split(values[4:], np.cumsum(values[:3])))


def align_documents(docs: DataFrame, rank_file: bytes, model: bytes) -> DataFrame:
    """`doc_id` and `alignment` of each row: the tokens and groups of its text, packed (see `unpack`).

    `rank_file` holds the lines of a `.tiktoken` file and `model` a sentencepiece model. Strings
    of special tokens are plain text. `alignment` is null for a null or empty text and for one
    that a side's tokens don't spell, such as a text with the sign that the model writes for a
    space. Repeated rows get equal results; columns other than `doc_id` and `text` are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                one = align(text.as_py(), rank_file, model)
                out.append(None if one is None else _pack(one))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.binary())], names=["doc_id", "alignment"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(found, "doc_id long, alignment binary")


def _links(found: Alignment) -> np.ndarray:
    """Each group's link as one number: the A id in the upper half, the B id in the lower."""
    a = found.a_ids[np.cumsum(found.a_sizes, dtype=np.int64) - 1].astype(np.uint64)
    return a << np.uint64(32) | found.b_ids[np.cumsum(found.b_sizes, dtype=np.int64) - 1]


def count_links(aligned: DataFrame) -> DataFrame:
    """`a_id`, `b_id` and `n_links` of every pair of ids linked anywhere, and `best`: whether no other A id is linked with the B id more often.

    The shorter of two linked tokens ends the longer one, so there are at most about as many
    pairs as bytes in both vocabularies, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("alignment").drop_null()
            for first in range(0, len(packed), ROWS):
                links, counts = np.unique(np.concatenate([_links(unpack(x.as_py())) for x in packed[first : first + ROWS]]), return_counts=True)
                columns = [(links >> np.uint64(32)).astype(np.int32), links.astype(np.uint32).astype(np.int32), counts.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a_id", "b_id", "n"])

    pairs = aligned.select("alignment").mapInArrow(count, "a_id int, b_id int, n long").groupBy("a_id", "b_id").agg(F.sum("n").alias("n_links"))
    return pairs.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")))


@lru_cache(maxsize=1)
def _numbers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal numbers under n, each followed by `,`, then by `|`, then by `;`: all their bytes, and where each begins and ends."""
    texts = [f"{i}{mark}".encode() for i in range(n) for mark in ",|;"]
    ends = np.cumsum([len(x) for x in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], ends])


def group_text(found: Alignment, n_ids: int) -> bytes:
    """All groups in order as `a1,a2|b1;a3|b2,b3`. No id may reach `n_ids`."""
    a_sizes, b_sizes = found.a_sizes.astype(np.int64), found.b_sizes.astype(np.int64)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    keys = np.empty(len(found.a_ids) + len(found.b_ids), np.int64)
    keys[np.arange(len(found.a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = found.a_ids.astype(np.int64) * 3
    keys[np.arange(len(found.b_ids)) + np.repeat(a_ends, b_sizes)] = found.b_ids.astype(np.int64) * 3
    keys[a_ends + b_ends - b_sizes - 1] += 1
    keys[a_ends + b_ends - 1] += 2
    data, starts = _numbers(n_ids)
    return gather_spans(data, starts[keys], starts[keys + 1])[0][:-1].tobytes()


def summarize(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """Counts of each document's tokens, groups and links, and how common its links are in the corpus.

    `links` is the result of `count_links`. Every task gets that table, whose size the two
    vocabularies bound. `n_best` counts the links marked best, `count_sum` adds up the links'
    corpus-wide counts, and `groups_sha256` is the digest of `group_text`. A document without an
    alignment has zeros and an empty digest.
    """
    known = links.select("a_id", "b_id", "n_links", "best").toArrow()
    codes = known.column("a_id").to_numpy().astype(np.uint64) << np.uint64(32) | known.column("b_id").to_numpy().astype(np.uint64)
    order = np.argsort(codes)
    n_ids = int(max([0, *(known.column(x).to_numpy().max(initial=0) for x in ("a_id", "b_id"))])) + 1
    table = aligned.sparkSession.sparkContext.broadcast((codes[order], known.column("n_links").to_numpy()[order], known.column("best").to_numpy(zero_copy_only=False)[order]))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = table.value
        for batch in batches:
            numbers, digests = np.zeros((len(batch), len(names)), np.int64), []
            for row, packed in enumerate(batch.column("alignment")):
                if not packed.is_valid:
                    digests.append("")
                    continue
                found = unpack(packed.as_py())
                at = np.searchsorted(codes, _links(found))
                numbers[row] = len(found.a_ids), len(found.b_ids), len(found.a_sizes), len(at), best[at].sum(), counts[at].sum()
                digests.append(hashlib.sha256(group_text(found, max(n_ids, int(found.a_ids.max()) + 1, int(found.b_ids.max()) + 1))).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, numbers.T), pa.array(digests, pa.string())], names=["doc_id", *names, "groups_sha256"])

    return aligned.mapInArrow(add, f"doc_id long, {', '.join(f'{x} long' for x in names)}, groups_sha256 string")
