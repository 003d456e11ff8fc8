"""Document fingerprints: a Merkle tree over phrases, paragraphs and sections.

A paragraph is a line, a section a run of paragraphs up to a blank line, and a phrase a
few words, cut after words picked by their hash so that an edit moves no cut beyond its
own surroundings. Each node's hash covers the hashes below it: equal roots mean equal
texts, and the branches that differ tell where an edit lies. A fingerprint is the root
plus the smallest phrase hashes, from which the share of common phrases is estimated.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.llm.arrays import span_names, text_slices, word_spans

#: Phrase hashes kept in a fingerprint. The likeness is off by about 0.07 at most texts.
SKETCH = 48
#: A word ends a phrase with a chance of one in this many.
PHRASE_WORDS = np.uint64(4)

#: Texts compared at once.
ROWS = 500

NEWLINE = 10

SECTIONS = "array<struct<hash: long, paragraphs: array<long>>>"


class Tree(NamedTuple):
    """A text's root and sketch, and for each section its hash and its paragraphs' hashes."""

    root: str
    sketch: list[str]
    sections: list[tuple[int, list[int]]]

    @property
    def fingerprint(self) -> str:
        return f"{self.root}:{''.join(self.sketch)}"


def _groups(children: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each node from the hashes of its children."""
    raw = np.ascontiguousarray(children).view(np.uint8)
    return span_names(raw, starts * 8, ends * 8)


def trees(texts: pa.Array) -> Iterator[Tree]:
    """The tree of each text; a null text counts as empty."""
    for _, data, offsets in text_slices(texts):
        starts, ends, _ = word_spans(data, offsets)
        # A phrase begins at a row's or line's start and after a cutting word; it includes the white space behind it.
        cut = ends[span_names(data, starts, ends) % PHRASE_WORDS == 0]
        lines = np.flatnonzero(data == NEWLINE) + 1
        phrase = np.unique(np.concatenate([cut, lines, offsets]))
        phrase = phrase[:-1] if len(phrase) and phrase[-1] == len(data) else phrase
        names = span_names(data, phrase, np.append(phrase[1:], len(data))) if len(phrase) else np.zeros(0, np.uint64)
        paragraph = np.unique(np.concatenate([lines, offsets]))
        paragraph = paragraph[paragraph < len(data)]
        first = np.searchsorted(phrase, paragraph)
        hashes = _groups(names, first, np.append(first[1:], len(phrase))) if len(first) else np.zeros(0, np.uint64)
        blank = data[paragraph] == NEWLINE
        at_phrase, at_paragraph = np.searchsorted(phrase, offsets), np.searchsorted(paragraph, offsets)
        for i in range(len(offsets) - 1):
            a, b = at_paragraph[i : i + 2]
            edges = [0, *(np.flatnonzero(blank[a:b]) + 1), b - a]
            sections = [(int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True), own.view(np.int64).tolist()) for s, e in zip(edges, edges[1:], strict=False) if len(own := hashes[a + s : a + e])]
            root = hashlib.blake2b(b"".join(x.to_bytes(8, "little", signed=True) for x, _ in sections), digest_size=16).hexdigest()
            least = np.unique((names[at_phrase[i] : at_phrase[i + 1]] >> np.uint64(32)).astype(np.uint32))[:SKETCH]
            yield Tree(root, [f"{x:08x}" for x in least.tolist()], sections)


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two fingerprinted texts have in common, 0 to 1; 1 only for equal texts."""
    if a == b:
        return 1.0
    x, y = ({s[i : i + 8] for i in range(33, len(s), 8)} for s in (a, b))
    if not x or not y:
        return 0.0
    least = sorted(x | y)[:SKETCH]
    jaccard = sum(s in x and s in y for s in least) / len(least)
    return min(0.999, 2 * jaccard / (1 + jaccard))


def fingerprint_documents(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of the column `text` as column `to`.

    A null text is fingerprinted as an empty one, repeated rows get equal results, and the
    other columns stay; a column already named `to` is replaced.
    """
    kept = docs.drop(to)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([t.fingerprint for t in trees(batch.column(text))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, to])

    return kept.mapInArrow(add, kept.limit(0).withColumn(to, F.lit("")).schema)


def document_trees(docs: DataFrame) -> DataFrame:
    """`doc_id`, `root` and `sections` (hash and paragraph hashes of each) of every row; null counts as empty."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section = pa.list_(pa.struct([("hash", pa.int64()), ("paragraphs", pa.list_(pa.int64()))]))
        for batch in batches:
            found = list(trees(batch.column("text")))
            sections = pa.array([[{"hash": h, "paragraphs": p} for h, p in t.sections] for t in found], section)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.root for t in found], pa.string()), sections], names=["doc_id", "root", "sections"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, f"doc_id long, root string, sections {SECTIONS}")


def changed_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where two versions of a corpus differ: `doc_id`, `section` and `paragraph` (both from 0) of each changed place.

    Takes two results of `document_trees` with unique doc_ids. Only branches whose
    hashes differ are followed, so unchanged documents and sections cost nothing further.
    A document or place that only one version has counts as changed there.
    """
    columns = lambda x, side: x.select("doc_id", F.col("root").alias(f"root_{side}"), F.col("sections").alias(f"sections_{side}"))
    both = columns(before, "a").join(columns(after, "b"), "doc_id", "full").where(~F.col("root_a").eqNullSafe(F.col("root_b")))
    empty = F.array().cast(SECTIONS)
    sections = both.select("doc_id", F.posexplode(F.arrays_zip(F.coalesce("sections_a", empty).alias("a"), F.coalesce("sections_b", empty).alias("b"))).alias("section", "pair"))
    differ = sections.where(~F.col("pair.a.hash").eqNullSafe(F.col("pair.b.hash")))
    none = F.array().cast("array<long>")
    places = differ.select("doc_id", "section", F.posexplode(F.arrays_zip(F.coalesce("pair.a.paragraphs", none).alias("a"), F.coalesce("pair.b.paragraphs", none).alias("b"))).alias("paragraph", "pair"))
    return places.where(~F.col("pair.a").eqNullSafe(F.col("pair.b"))).select("doc_id", "section", "paragraph")


def with_next(docs: DataFrame, columns: list[str], parts: int, each: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]] | None = None, schema: str = "") -> DataFrame:
    """Adds `next_` copies of string columns: their values in the following row by descending doc_id, and after the last row in the first.

    Rows are dealt to about `parts` ranges of doc_id and read once in order. The first row
    of each range also goes to the range before it, so no task needs more than its own rows.
    Rows with the same doc_id follow each other by a hash of the columns; null ids come last.
    `each`, if given, turns the batches into rows of `schema` in the same Python step.
    """
    keyed = docs.select("doc_id", *columns, (-F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62)))).alias("key"), F.xxhash64(*columns).alias("tie"))
    cuts = sorted({float(x) for x in keyed.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    inner = [x for x in cuts if -(2.0**62) < x < 2.0**62]
    ranges = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="key", outputCol="part") if inner else None
    ranged = ranges.transform(keyed) if ranges else keyed.withColumn("part", F.lit(0.0))
    heads = sorted((r.part, *r["head"]) for r in ranged.groupBy("part").agg(F.min(F.struct("key", "tie")).alias("head")).collect())
    copied = [(key, tie, heads[i - 1][0]) for i, (_, key, tie) in enumerate(heads)]
    edges = F.broadcast(docs.sparkSession.createDataFrame(copied, "key long, tie long, before double"))
    copies = ranged.join(edges, ["key", "tie"]).dropDuplicates(["key", "tie"])
    names = ["doc_id", "key", "tie", *columns]
    dealt = ranged.select("part", F.lit(False).alias("copy"), *names).unionByName(copies.select(F.col("before").alias("part"), F.lit(True).alias("copy"), *names))
    ordered = dealt.repartition(parts, "part").sortWithinPartitions("part", "copy", "key", "tie")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.RecordBatch | None = None
        for batch in batches:
            rows = pa.Table.from_batches([last, batch] if last is not None else [batch]).combine_chunks().to_batches()[0]
            last = rows.slice(rows.num_rows - 1)
            here, after = rows.slice(0, rows.num_rows - 1), rows.slice(1)
            paired = pa.RecordBatch.from_arrays([*(here.column(c) for c in ("doc_id", *columns)), *(after.column(c) for c in columns)], names=["doc_id", *columns, *(f"next_{c}" for c in columns)])
            paired = paired.filter(pc.and_(pc.equal(here.column("part"), after.column("part")), pc.invert(here.column("copy"))))
            yield from each(paired) if each else [paired]

    return ordered.mapInArrow(follow, schema or docs.limit(0).select("doc_id", *columns, *(F.col(c).alias(f"next_{c}") for c in columns)).schema)


def compare_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints each row's `text` and an edited copy, whose second half is replaced by the beginning of the next row's text.

    Returns `doc_id`, `n_chars`, the digest and the fingerprints, and how alike the text is to its copy
    (`near_edited`) and to the next text (`near_next`). Texts must not be null; see `with_next` for their order.
    """
    columns = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(batch), ROWS):
            rows = batch.slice(first, ROWS)
            texts, following = rows.column("text").to_pylist(), rows.column("next_text").to_pylist()
            prints = lambda x: [t.fingerprint for t in trees(pa.array(x, pa.large_string()))]
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, following, strict=True)]
            own, changed = prints(texts), prints(edited)
            # Most rows are followed by their next text's own row.
            after = [own[i + 1] if texts[i + 1 : i + 2] == [x] else None for i, x in enumerate(following)]
            others = iter(prints([x for x, known in zip(following, after, strict=True) if known is None]))
            after = [known or next(others) for known in after]
            found = [
                rows.column("doc_id"), [len(x) for x in texts], [hashlib.sha256(x.encode()).hexdigest() for x in edited], own, changed,
                list(map(likeness, own, changed)), list(map(likeness, own, after)),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) if isinstance(x, list) else x.cast(kind) for x, kind in zip(found, columns.values(), strict=True)], names=list(columns))

    return with_next(docs, ["text"], parts, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
