"""Best-fit packing of tokenised documents into fixed-length training sequences by minimum bin slack.

Documents become pieces of at most `capacity` tokens. Only the number of pieces of
each length matters for packing, so the plan is made from a histogram of at most
`capacity` rows, whatever the size of the corpus: for each sequence pattern, a bitset
subset-sum search over the lengths still available finds the fullest combination that
holds the longest one left, and the pattern is repeated as often as the lengths last.
Spark then numbers the pieces of each length and looks up where each one goes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarchive.llm.arrays import gather_spans, span_names, text_slices, word_spans
from solarchive.session import shared_dir

#: Words whose ids a Python worker remembers; beyond it the memory starts afresh.
KNOWN_WORDS = 1_500_000
#: Pieces of one length that one task numbers, about.
PIECES_PER_GROUP = 50_000

PIECES = "doc_id long, row_key long, piece int, start long, length long, ids_crc32 long"

#: Lower-case ASCII words with at most a run of marks behind them. The tokenizer's own
#: normalising and splitting would leave them as these two parts, so its model alone will do.
PLAIN = re.compile(r"([a-z]+)([.,;:!?]*)")

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of texts by a lower-casing word-level BPE file of `tokenizers`, each distinct word encoded once while remembered.

    Such a tokenizer never joins characters over white space, so a text's ids are
    its words' ids in order.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self._forget()

    def _encode(self, words: list[str]) -> list[list[int]]:
        found, others = [], []
        for word in words:
            plain = PLAIN.fullmatch(word.lower()) if word.isascii() else None
            if plain is None:
                others.append(len(found))
            found.append([t.id for part in plain.groups() if part for t in self.model.tokenize(part)] if plain else [])
        for i, x in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False), strict=True):
            found[i] = x.ids
        return found

    def _forget(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.spans = np.zeros((0, 2), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, names: np.ndarray, words: list[str]) -> None:
        if len(self.names) + len(names) > KNOWN_WORDS:
            self._forget()
        found = self._encode(words)
        ends = len(self.ids) + np.cumsum([len(x) for x in found])
        spans = np.stack([np.concatenate([[len(self.ids)], ends[:-1]]), ends], axis=1)
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        names = np.concatenate([self.names, names])
        order = np.argsort(names, kind="stable")
        self.names, self.spans = names[order], np.concatenate([self.spans, spans])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and where each row's ids begin."""
        starts, ends, counts = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        names = span_names(data, starts, ends)
        order = np.argsort(names)
        first = np.concatenate([[True], names[order][1:] != names[order][:-1]])
        distinct, at = names[order][first], order[first]
        known = self._places(distinct)
        if (new := known < 0).any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at[new]], ends[at[new]], strict=True)])
            known = self._places(distinct)
            if (known < 0).any():  # the memory started afresh
                new = known < 0
                self._learn(distinct[new], [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at[new]], ends[at[new]], strict=True)])
                known = self._places(distinct)
        place = np.empty(len(names), np.int64)
        place[order] = known[np.cumsum(first) - 1]
        ids, word_offsets = gather_spans(self.ids, self.spans[place, 0], self.spans[place, 1])
        return ids, word_offsets[np.concatenate([[0], np.cumsum(counts)])]

    def _places(self, names: np.ndarray) -> np.ndarray:
        if not len(self.names):
            return np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, at, -1)


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cuts each document's ids, followed by `end_id`, into pieces of at most `capacity` tokens.

    Reads `doc_id` and `text`; a null text counts as empty and gives one piece that
    holds the end id alone. `row_key` spreads pieces evenly, also where a doc_id repeats.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            doc_ids, keys = batch.column("doc_id"), batch.column("row_key")
            for first, data, offsets in text_slices(batch.column("text")):
                ids, at = encoder.encode(data, offsets)
                rows = []
                for i in range(len(at) - 1):
                    own = np.append(ids[at[i] : at[i + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(first + i, k, s, len(own[s : s + capacity]), zlib.crc32(own[s : s + capacity].tobytes())) for k, s in enumerate(range(0, len(own), capacity))]
                row, piece, start, length, crc = map(np.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), keys.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "row_key", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES)


class Pattern(NamedTuple):
    """Lengths that share a sequence, longest first, and how many sequences look like this."""

    lengths: list[int]
    times: int


def fullest_combination(counts: dict[int, int], capacity: int) -> list[int]:
    """The longest length left, and with it those that leave the least room unused.

    Bit s of a bitset says that lengths summing to s can be chosen. One bitset is kept
    per added copy, so the choice is read back from the last to the first.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        for _ in range(min(counts[length] - (length == longest), room // length)):
            grown = reach | (reach << length) & within
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return sorted(chosen, reverse=True)


def packing_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Uses up a histogram of lengths, pattern by pattern. Each pattern is repeated until one of its lengths runs short."""
    left, patterns = {k: v for k, v in counts.items() if v}, []
    while left:
        lengths = fullest_combination(left, capacity)
        needed = {x: lengths.count(x) for x in set(lengths)}
        times = min(left[x] // k for x, k in needed.items())
        patterns.append(Pattern(lengths, times))
        for x, k in needed.items():
            left[x] -= k * times
            if not left[x]:
                del left[x]
    return patterns


def _numbered(pieces: DataFrame) -> DataFrame:
    """Adds `number`: 0, 1, ... among the pieces of a length, in groups so that a common length is no single task."""
    groups = pieces.withColumn("lot", F.pmod("row_key", F.greatest(F.lit(1), F.ceil(F.col("n_pieces") / PIECES_PER_GROUP))))
    sizes = groups.groupBy("length", "lot").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "lot", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "lot").orderBy("row_key", "doc_id", "piece")
    return groups.withColumn("place", F.row_number().over(within) - 1).join(sizes, ["length", "lot"]).withColumn("number", F.col("before") + F.col("place"))


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Gives each piece a sequence and its offset there; a sequence's pieces follow each other without gaps.

    The histogram (one row per length, at most `capacity`) is the only thing collected.
    Needs a stored input, because it reads it more than once.
    """
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, first_sequence = [], 0
    used = dict.fromkeys(histogram, 0)
    for lengths, times in packing_patterns(histogram, capacity):
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        for length in sorted(set(lengths)):
            places = [int(offsets[i]) for i, x in enumerate(lengths) if x == length]
            slots.append((length, used[length], first_sequence, places))
            used[length] += len(places) * times
        first_sequence += times
    slots.sort()
    slot_keys = [(length, start) for length, start, _, _ in slots]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, starts = (np.array(x) for x in zip(*slot_keys, strict=True))
        begins = {int(x): i for i, x in reversed(list(enumerate(lengths)))}
        for batch in batches:
            sequence, offset = [], []
            ends = {x: int(np.searchsorted(lengths, x, "right")) for x in begins}
            for length, number in zip(batch.column("length").to_pylist(), batch.column("number").to_pylist(), strict=True):
                a = begins[length]
                _, start, first, places = slots[a + int(np.searchsorted(starts[a : ends[length]], number, "right")) - 1]
                copy, k = divmod(number - start, len(places))
                sequence.append(first + copy)
                offset.append(places[k])
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    sizes = pieces.sparkSession.createDataFrame(list(histogram.items()) or [(0, 0)], "length long, n_pieces long")
    numbered = _numbered(pieces.join(F.broadcast(sizes), "length"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Packs documents into sequences of at most `capacity` tokens.

    One row per piece: `doc_id`, `piece` (from 0), `start` (the document's ids before
    it), `length`, `ids_crc32` (of the ids as little-endian 32-bit integers),
    `sequence_id` and `offset`. Null and empty texts hold the end id alone, repeated rows
    are packed as often as they occur, an empty table gives no rows, and columns other
    than `doc_id` and `text` are ignored.
    """
    shared_dir(docs.sparkSession)
    return pack_pieces(token_pieces(docs, tokenizer_json, capacity, end_id).checkpoint(), capacity)
