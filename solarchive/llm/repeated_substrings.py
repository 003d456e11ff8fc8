"""Exact removal of long substrings that occur more than once, by prefix doubling.

A position's rank at length h names the h bytes that start there; the rank at length 2h
comes from the pair of ranks at the position and h further on. Lengths double until ranks
are unique or the threshold is reached. Sorting every position of a corpus would move many
times its size, so at lengths below the threshold a window of `threshold` bytes is
represented by the position in it with the least rank. Equal windows have equal
representatives, so a representative that is unique settles all its windows; one whose
surroundings agree wherever it occurs settles them too. Only the rest goes on to the next
length, and at the threshold each remaining window is compared itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.llm.arrays import text_slices
from solarchive.llm.lookups import bucket_count, by_bucket, meet, text_bytes, with_blocks

#: Bytes of text handled at once, so that temporaries stay in the processor's cache.
SLICE = 250_000
#: Low bits of a value that hold a position; a text may have up to 2**30 bytes.
POSITION = np.uint64((1 << 30) - 1)
#: The lowest bit of a rank is left free for an answer.
FLAG = np.uint64(1)

PAIR = np.dtype([("rank", "<u8"), ("around", "<u8")])


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The rank of a pair of ranks."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _first_ranks(data: np.ndarray) -> np.ndarray:
    """At length 8, a position's rank is the eight bytes themselves."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def _longer(ranks: np.ndarray, length: int, wanted: int) -> tuple[np.ndarray, int]:
    """Doubles the length of the ranks until it is `wanted`; the last pair may overlap."""
    while length < wanted:
        step = min(length, wanted - length)
        ranks = _pair(ranks[:-step], ranks[step:]) if step < len(ranks) else ranks[:0]
        length += step
    return ranks, length


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _windows(offsets: np.ndarray, threshold: int) -> np.ndarray:
    """Whether a window of `threshold` bytes that stays in its row starts at each position."""
    steps = np.zeros(offsets[-1] + 1, np.int32)
    rows = np.diff(offsets) >= threshold
    np.add.at(steps, offsets[:-1][rows], 1)
    np.add.at(steps, offsets[1:][rows] - threshold + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _regions(ranks: np.ndarray, length: int, threshold: int, open_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of open windows with one representative: their starts and lengths, and the representative's rank with that of all bytes around it."""
    n = len(open_windows)
    width = threshold - length + 1
    if width == 1:
        starts = np.flatnonzero(open_windows)
        pairs = np.zeros(len(starts), PAIR)
        pairs["rank"] = ranks[starts] & ~FLAG
        return starts, np.ones(len(starts), np.int64), pairs
    marked = ranks & ~POSITION | np.arange(len(ranks), dtype=np.uint64)
    at = np.zeros(n, np.int64)
    least = _window_minima(marked, width) & POSITION
    at[: len(least)] = least
    begins, ends = open_windows.copy(), open_windows.copy()
    changes = at[1:] != at[:-1]
    begins[1:] &= changes | ~open_windows[:-1]
    ends[:-1] &= changes | ~open_windows[1:]
    starts, last = np.flatnonzero(begins), np.flatnonzero(ends)
    end = last + threshold - length
    around = _pair((last - starts).astype(np.uint64), (at[starts] - starts).astype(np.uint64))
    for k in range(0, threshold + width, length):
        around = _pair(around, ranks[np.minimum(starts + k, end)])
    pairs = np.zeros(len(starts), PAIR)
    pairs["rank"], pairs["around"] = ranks[at[starts]] & ~FLAG, around
    return starts, last - starts + 1, pairs


def _spread(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Marks the positions of the given disjoint runs."""
    steps = np.zeros(n + 1, np.int8)
    steps[starts] += 1
    np.subtract.at(steps, starts + lengths, 1)
    return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


def _settle(data: np.ndarray, offsets: np.ndarray, threshold: int, lengths: list[int], answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray | None]:
    """Applies the answers at each length. Gives the windows known to be repeated, and the pairs to ask about at the next length, if there is one."""
    open_windows = _windows(offsets, threshold)
    repeated = np.zeros(len(data), bool)
    if len(data) < threshold:
        return repeated, np.zeros(0, PAIR) if len(answers) < len(lengths) else None
    ranks, length = _first_ranks(data), 8
    for wanted, known in zip(lengths, [*answers, None], strict=False):
        if not open_windows.any():
            return repeated, np.zeros(0, PAIR) if len(answers) < len(lengths) else None
        ranks, length = _longer(ranks, length, wanted)
        starts, sizes, pairs = _regions(ranks, length, threshold, open_windows)
        if known is None:
            return repeated, pairs
        found = np.zeros(len(starts), np.int8)  # 0: unique, 1: the same wherever it occurs, 2: still open
        if len(known):
            at = np.minimum(np.searchsorted(known, pairs["rank"]), len(known) - 1)
            found = np.where(known[at] & ~FLAG == pairs["rank"], 1 + (known[at] & FLAG).astype(np.int8), 0)
        repeated |= _spread(starts[found == 1], sizes[found == 1], len(data))
        open_windows = _spread(starts[found == 2], sizes[found == 2], len(data))
    return repeated, None


def _count(packed: list[bytes]) -> list[bytes]:
    """For each block's pairs: the ranks that occur again anywhere, flagged if their surroundings differ."""
    blocks = [np.frombuffer(x, PAIR) for x in packed]
    rank, around = (np.concatenate([x[c] for x in blocks]) for c in PAIR.names)
    order = np.argsort(rank)
    rank, around = rank[order], around[order]
    first = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
    sizes = np.diff(np.append(first, len(rank)))
    mixed = np.minimum.reduceat(around, first) != np.maximum.reduceat(around, first)
    again = (rank[first] | mixed.astype(np.uint64))[sizes > 1]
    out = []
    for x in blocks:
        own = x["rank"]
        at = np.minimum(np.searchsorted(again, own), max(len(again) - 1, 0))
        out.append(np.unique(again[at][again[at] & ~FLAG == own]).tobytes() if len(again) else b"")
    return out


def remove_repeats(docs: DataFrame, threshold: int = 200) -> DataFrame:
    """Removes every byte covered by a string of `threshold` bytes that also starts anywhere else in the corpus.

    Returns for each row `doc_id`, `n_bytes`, `spans` (start and end, in bytes, of each
    maximal removed run) and `kept`, the remaining bytes. Matches never cross texts, and all
    of them are judged on the input, so no copy survives as the original. Null counts as
    empty; empty and short texts keep all they have; repeated rows lose all that they share.
    Columns other than `doc_id` and `text` are ignored.
    """
    lengths = [x for x in (64, 128) if 2 * x <= threshold + 64 and x < threshold] + [threshold]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = text_bytes(rows)
    blocked = with_blocks(rows, size)
    buckets = bucket_count(size / 40)

    def read(answers: pa.Table | None, rounds: int) -> list[np.ndarray]:
        found: list[list[np.ndarray]] = [[] for _ in range(rounds)]
        for level, answer in zip(answers.column("level").to_pylist(), answers.column("answer"), strict=True) if rounds else ():
            found[level].append(np.frombuffer(answer.as_py(), np.uint64))
        return [np.sort(np.concatenate(x)) if x else np.zeros(0, np.uint64) for x in found]

    def ask(texts: pa.Table, answers: pa.Table | None, rounds: int) -> pa.Table:
        known = read(answers, rounds)
        pairs = [_settle(data, offsets, threshold, lengths, known)[1] for _, data, offsets in text_slices(texts.column("text"), SLICE)]
        pairs = np.concatenate(pairs) if pairs else np.zeros(0, PAIR)
        pairs = pairs[np.lexsort((pairs["around"], pairs["rank"]))]
        # Two copies of a pair say all that more would say.
        pairs = np.concatenate([pairs[:2], pairs[2:][pairs[2:] != pairs[:-2]]])
        places, keys = [], []
        for bucket, part in by_bucket(pairs["rank"], buckets):
            places.append(bucket)
            keys.append(pairs[part].tobytes())
        return pa.table({"block": pa.array([texts.column("block")[0].as_py() if texts.num_rows else 0] * len(keys), pa.int32()), "bucket": pa.array(places, pa.int32()), "keys": pa.array(keys, pa.binary())})

    def ask_first(texts: pa.Table) -> pa.Table:
        return ask(texts, None, 0)

    def ask_after(rounds: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda texts, answers: ask(texts, answers, rounds)

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = read(answers, len(lengths))
        spans, kept = [], []
        for _, data, offsets in text_slices(texts.column("text"), SLICE):
            covered = _settle(data, offsets, threshold, lengths, known)[0]
            if covered.any():
                starts = np.flatnonzero(covered)
                steps = np.zeros(len(data) + 1, np.int32)
                steps[starts] += 1
                steps[starts + threshold] -= 1
                covered = np.cumsum(steps[:-1]) > 0
            for a, b in zip(offsets, offsets[1:], strict=False):
                own = covered[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(data[a:b][~own].tobytes())
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_bytes": pa.array([len(k) + sum(s["end"] - s["start"] for s in x) for k, x in zip(kept, spans, strict=True)], pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary()),
        })

    asks = "block int, bucket int, keys binary"
    texts, answers = blocked.groupBy("block"), None
    for level in range(len(lengths)):
        if answers is None:
            asked = texts.applyInArrow(ask_first, asks)
        else:
            asked = texts.cogroup(answers.groupBy("block")).applyInArrow(ask_after(level), asks)
        found = meet(asked, _count).withColumn("level", F.lit(level))
        answers = found if answers is None else answers.unionByName(found)
    return texts.cogroup(answers.groupBy("block")).applyInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
