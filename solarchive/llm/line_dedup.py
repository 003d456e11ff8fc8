"""Removal of repeated runs of lines, found by winnowing.

A gram is the shortest run of lines from a line on that has `gram_words` words; a window the
shortest that has `window_words`. Of each window's grams the one with the least hash is its
fingerprint, so two equal runs as long as a window always share one, however far apart
they are. Each fingerprint's occurrences are joined to the first one, the match is extended
line by line in both directions, and the later run is deleted.

The first text with a fingerprint may lack the lines around it that later texts share. So
where a fingerprint occurs again, the windows that picked it are compared as well, and each
that occurred before is deleted whole. Every run as long as a window is made up of windows:
the shortest from each of its lines on, and the shortest up to each. Every line deleted has an
equal one earlier on, so the first occurrence of a line always stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.llm.arrays import span_names, text_slices, word_spans
from solarchive.session import shared_dir

WINDOWS = "array<struct<name: long, first: int, last: int>>"
LINES = f"doc_id long, row_key long, numbers array<int>, names array<long>, prints array<struct<gram: long, at: int, windows: {WINDOWS}>>"
RUNS = "array<struct<first: int, last: int>>"


class Lines(NamedTuple):
    """A row's lines with words, its fingerprints and the windows that picked them.

    `at` is a fingerprint's place among the lines, `counts` its number of windows. These follow
    each other in the fingerprints' order, with the numbers of their first and last lines.
    """

    numbers: np.ndarray
    names: np.ndarray
    grams: np.ndarray
    at: np.ndarray
    counts: np.ndarray
    windows: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def _range_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The place of the least value in each values[start:end], the leftmost of equal ones; no range is empty."""
    levels = [np.arange(len(values))]
    while 1 << len(levels) <= int((ends - starts).max(initial=1)):
        below, step = levels[-1], 1 << (len(levels) - 1)
        a, b = below[:-step], below[step:]
        levels.append(np.where(values[b] < values[a], b, a))
    out = np.empty(len(starts), np.int64)
    depth = np.frexp((ends - starts).astype(float))[1] - 1
    for k, level in enumerate(levels):
        own = depth == k
        a, b = level[starts[own]], level[ends[own] - (1 << k)]
        out[own] = np.where(values[b] < values[a], b, a)
    return out


def _winnow(data: np.ndarray, offsets: np.ndarray, gram_words: int, window_words: int) -> Iterator[Lines]:
    """The lines, fingerprints and windows of each row."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1])
    ends = ends - (data[ends - 1] == 10)
    numbers = np.arange(len(starts)) - np.searchsorted(starts, offsets[rows])
    words = np.searchsorted(word_spans(data, offsets)[0], np.stack([starts, ends]))
    full = words[1] > words[0]
    starts, ends, rows, numbers, words = starts[full], ends[full], rows[full], numbers[full], words[:, full]
    names = span_names(data, starts, ends)
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    row_ends = bounds[rows + 1]

    def reach(count: int) -> np.ndarray:
        """The line after the shortest run of `count` words from each line on; beyond the row's end if there is none."""
        after = np.searchsorted(words[1], words[0] + count) + 1
        return np.where(after <= row_ends, after, len(starts) + 1)

    gram_ends, window_ends = reach(gram_words), reach(window_words)
    is_gram, is_window = gram_ends <= len(starts), window_ends <= len(starts)
    first = np.arange(len(starts))
    grams = np.full(len(starts), np.iinfo(np.uint64).max)
    grams[is_gram] = span_names(np.ascontiguousarray(names).view(np.uint8), first[is_gram] * 8, gram_ends[is_gram] * 8)
    inside = np.searchsorted(np.where(is_gram, gram_ends, len(starts) + 1), window_ends, "right") if is_gram.all() else None
    if inside is None:
        # Gram ends rise within a row; where a row has none left, the search stops at its last gram.
        steady = np.maximum.accumulate(np.where(is_gram, gram_ends, row_ends))
        inside = np.searchsorted(steady, window_ends, "right")
    choice = np.full(len(starts), -1)
    if is_window.any():
        choice[is_window] = _range_minima(grams, first[is_window], np.maximum(inside[is_window], first[is_window] + 1))
    picked = np.unique(choice[is_window])

    # The shortest window up to each line begins where a window does, whose fingerprint it takes.
    back = np.searchsorted(words[0], words[1] - window_words, "right") - 1
    is_end = back >= bounds[rows]
    spans = np.unique(np.stack([np.append(first[is_window], back[is_end]), np.append(window_ends[is_window], first[is_end] + 1)], axis=1), axis=0)
    begin, end = spans[np.argsort(choice[spans[:, 0]], kind="stable")].T
    windows = span_names(np.ascontiguousarray(names).view(np.uint8), begin * 8, end * 8)
    edges = np.searchsorted(choice[begin], np.append(picked, len(starts)))
    at = np.searchsorted(picked, bounds)
    for i in range(len(offsets) - 1):
        a, b = bounds[i : i + 2]
        own = picked[at[i] : at[i + 1]]
        w = slice(edges[at[i]], edges[at[i + 1]])
        yield Lines(numbers[a:b], names[a:b], grams[own], own - a, np.diff(edges[at[i] : at[i + 1] + 1]), windows[w], numbers[begin[w]], numbers[end[w] - 1])


def _lists(counts: list[int] | np.ndarray, values: pa.Array) -> pa.Array:
    """Lists of the given lengths, filled with the values in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def _fingerprints(docs: DataFrame, gram_words: int, window_words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, data, offsets in text_slices(batch.column("text")) for x in _winnow(data, offsets, gram_words, window_words)]
            rows = pa.array([len(x.grams) > 0 for x in found], pa.bool_())
            found = [x for x in found if len(x.grams)]
            if not found:
                continue
            flat = Lines(*map(np.concatenate, zip(*found, strict=True)))
            whole = lambda x: pa.array(x.astype(np.int32))
            name = lambda x: pa.array(x.view(np.int64))
            windows = pa.StructArray.from_arrays([name(flat.windows), whole(flat.firsts), whole(flat.lasts)], ["name", "first", "last"])
            prints = pa.StructArray.from_arrays([name(flat.grams), whole(flat.at), _lists(flat.counts, windows)], ["gram", "at", "windows"])
            sizes = [len(x.names) for x in found]
            kept = batch.filter(rows)
            yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("row_key"), _lists(sizes, whole(flat.numbers)), _lists(sizes, name(flat.names)), _lists([len(x.grams) for x in found], prints)], names=["doc_id", "row_key", "numbers", "names", "prints"])

    return docs.select("doc_id", "row_key", "text").mapInArrow(find, LINES)


def _extended(matches: DataFrame) -> DataFrame:
    """For each match, the first and last line number of the run that equals the earlier one."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = [], []
            for numbers, names, earlier, at, shift in zip(*(batch.column(c) for c in ("numbers", "names", "earlier", "at", "shift")), strict=True):
                names, earlier = names.values.to_numpy(), earlier.values.to_numpy()
                at, shift = at.as_py(), shift.as_py()
                n = min(len(names), len(earlier) + shift) - max(shift, 0)
                begin = max(shift, 0)
                same = names[begin : begin + n] == earlier[begin - shift : begin - shift + n]
                before, after = np.flatnonzero(~same[: at - begin + 1]), np.flatnonzero(~same[at - begin :])
                lines = numbers.values.to_numpy()
                first.append(int(lines[begin + (before[-1] + 1 if len(before) else 0)]))
                last.append(int(lines[at + after[0] - 1 if len(after) else begin + n - 1]))
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["row_key", "first", "last"])

    return matches.mapInArrow(extend, "row_key long, first int, last int")


def _repeated_windows(prints: DataFrame) -> DataFrame:
    """First and last line number of each window that occurred before, from the fingerprints that occur again."""
    windows = prints.select("doc_id", "row_key", F.explode("windows").alias("w")).select("doc_id", "row_key", "w.*")
    place = F.struct("doc_id", "row_key", "first")
    origin = windows.groupBy("name").agg(F.min(place).alias("o"), F.max(place).alias("x")).where("o <> x")
    again = windows.join(origin.select("name", F.col("o.row_key").alias("earlier_key"), F.col("o.first").alias("earlier_first")), "name")
    return again.where("row_key <> earlier_key or first <> earlier_first").select("row_key", "first", "last")


def _merged(removed: DataFrame) -> DataFrame:
    """Joins the runs of each row that overlap or follow each other."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for runs in batch.column("runs"):
                first, last = (runs.values.field(c).to_numpy() for c in ("first", "last"))
                order = np.argsort(first, kind="stable")
                first, last = first[order], np.maximum.accumulate(last[order])
                begins = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))
                ends = np.append(begins[1:], len(first)) - 1
                out.append([{"first": a, "last": b} for a, b in zip(first[begins].tolist(), last[ends].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))], names=["row_key", "runs"])

    return removed.mapInArrow(merge, f"row_key long, runs {RUNS}")


def remove_repeated_lines(docs: DataFrame, gram_words: int = 25, window_words: int = 50) -> DataFrame:
    """Deletes runs of lines from `text` that occur earlier in the corpus, by doc_id and line.

    A repeated run of `window_words` words or more is always found, one of fewer than
    `gram_words` never. Adds `n_lines` and `n_removed`; the other columns stay as they are,
    and columns that already have the added names are replaced. A null text stays null with
    no lines. Rows with the same doc_id and text count as one and get equal results.
    """
    shared_dir(docs.sparkSession)
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    lines = _fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key, F.col("text").cast("string").alias("text")), gram_words, window_words).checkpoint()
    found = lines.select("doc_id", "row_key", F.explode("prints").alias("p")).select("doc_id", "row_key", "p.*")
    origin = found.groupBy("gram").agg(F.min(F.struct("doc_id", "row_key", "at")).alias("o"), F.max(F.struct("doc_id", "row_key", "at")).alias("x"))
    origin = origin.where("o <> x").select("gram", F.col("o.row_key").alias("earlier_key"), F.col("o.at").alias("earlier_at"))
    again = found.join(origin, "gram")
    later = again.where("row_key <> earlier_key or at <> earlier_at")
    # Fingerprints of one run share its shift against the earlier text, but other runs may too, so each is extended.
    later = later.select("row_key", "earlier_key", "at", (F.col("at") - F.col("earlier_at")).alias("shift")).distinct()
    # A text may have very many later copies, which are spread over lots; each lot gets the text once.
    later = later.withColumn("lot", F.pmod("row_key", F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    by_row = lines.dropDuplicates(["row_key"])
    earlier = later.select("earlier_key", "lot").distinct().join(by_row.select(F.col("row_key").alias("earlier_key"), F.col("names").alias("earlier")), "earlier_key")
    pairs = later.join(by_row.select("row_key", "numbers", "names"), "row_key").join(earlier, ["earlier_key", "lot"])
    runs = _extended(pairs).unionByName(_repeated_windows(again))
    removed = _merged(runs.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("runs")))

    # The caller's other columns travel in one struct, so that none can clash with a name used here.
    own = docs.drop("n_lines", "n_removed")
    rows = own.select(row_key, F.col("text").cast("string").alias("text"), F.struct("*").dropFields("text").alias("rest"))
    split = F.split("text", "\n", -1)
    kept = F.when(F.col("runs").isNotNull(), F.filter(split, lambda _, i: ~F.exists("runs", lambda r: i.between(r.first, r.last))))
    size = F.coalesce(F.when(F.col("text") != "", F.size(split)), F.lit(0)).alias("n_lines")
    found = rows.join(removed, "row_key", "left").select("rest", "text", size, kept.alias("kept"))
    text = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("text"))
    columns = [(text if c == "text" else F.col("rest").getField(c)).alias(c) for c in own.columns]
    return found.select(*columns, "n_lines", F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).alias("n_removed"))
