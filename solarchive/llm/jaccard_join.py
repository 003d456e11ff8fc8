"""Exact join of documents on the Jaccard similarity of their word shingles.

Sets of different sizes need different plans. A small set has few subsets of the size that
two similar sets must share, so it lists them, and equal subsets meet. A large set goes to
the inverted lists of its rarest shingles: two similar sets share one of them. Up to which
size subsets are listed is decided by comparing the rows that either plan makes.

Copies of a set count once. Shingles that no other set has are known before the lists are
made and never enter them. Candidates are compared in two steps: first a few sets of each list
with the others, which joins groups of near copies without going through their pairs, and
then only sets that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.llm.arrays import mix, span_names, text_slices, word_spans
from solarchive.llm.components import connected_components
from solarchive.llm.lookups import bucket_count, by_bucket, meet, squeeze, text_bytes, unsqueeze, unsqueezed, with_blocks, with_squeezed_text
from solarchive.session import shared_dir

#: No larger sets list subsets, whatever the similarity.
SMALL = 13
#: How often a few sets of each list are compared with its others before the pairs still left are.
HEAD_TURNS = 2
#: 64-bit words of the bitmaps that bound how far two sets differ.
BITMAP = 8
#: Shingles are counted by their 40 highest bits.
COUNTED = np.uint64(24)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `words` words as sorted 64-bit names; a shorter text is one shingle."""
    for _, data, offsets in text_slices(texts):
        data = _LOWER[data]
        starts, ends, counts = word_spans(data, offsets)
        names = span_names(data, starts, ends)
        shingles = np.zeros(max(0, len(names) - words + 1), np.uint64)
        for i in range(words):
            shingles += names[i : i + len(shingles)] * _PLACES[i]
        shingles = mix(shingles)
        at = 0
        for n in counts.tolist():
            if n >= words:
                yield np.unique(shingles[at : at + n - words + 1])
            elif n:
                yield mix(np.sum(names[at : at + n] * _PLACES[:n], keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
            at += n


def _set_name(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set of shingles."""
    return int(mix(np.sum(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> bytes:
    """Each bit tells whether an odd number of shingles falls on it, so two bitmaps differ in at most as many bits as the sets in shingles."""
    bits = np.bincount((shingles % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def _needed(size: int, percent: int) -> int:
    """Shingles that a set must share with any set similar to it."""
    return -(-size * percent // 100)


def _largest_listing(percent: int) -> int:
    """Up to which size sets may list subsets: two similar ones each lack at most one of the other's shingles."""
    return max(n for n in range(SMALL + 1) if n - _needed(n, percent) <= 1)


def _stored(shingles: np.ndarray) -> bytes:
    """The 48 highest bits of each shingle, which tell apart all that are compared with each other."""
    return np.ascontiguousarray((shingles >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _restored(stored: bytes) -> np.ndarray:
    padded = np.zeros((len(stored) // 6, 8), np.uint8)
    padded[:, :6] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return padded.view(np.uint64).ravel()


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted 40-bit keys and their counts, byte by byte, so that the high bytes compress."""
    return squeeze(np.concatenate([np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :5].T.ravel(), np.minimum(counts, 255).astype(np.uint8)]).tobytes())


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(unsqueeze(packed), np.uint8).reshape(6, -1)
    keys = np.zeros((planes.shape[1], 8), np.uint8)
    keys[:, :5] = planes[:5].T
    return keys.view(np.uint64).ravel(), planes[5]


def _rarity(packed: list[bytes]) -> list[bytes]:
    """For each key that a block asks about: 0 if one set has it, else a number that grows with the sets that do."""
    blocks = [_unpack(x) for x in packed]
    keys, counts = (np.concatenate([x[i] for x in blocks]) for i in (0, 1))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.add.reduceat(counts, first)
    grade = np.where(sums < 128, sums, np.minimum(255, 128 + 4 * np.log2(np.maximum(sums, 128) / 128))).astype(np.uint8)
    grade[sums == 1] = 0
    return [squeeze(grade[np.searchsorted(keys[first], own)].tobytes()) for own, _ in blocks]


def _list_keys(shingles: np.ndarray, grades: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of which a similar set must have one, and how many rarer ones come before each; those of one set only are left out."""
    order = np.lexsort((shingles, grades))[: len(shingles) - _needed(len(shingles), percent) + 1]
    shared = np.flatnonzero(grades[order])
    return shingles[order[shared]], shared


def _subset_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Names of the subsets that a similar small set may share: all shingles, or all but one where that is enough."""
    each = mix(shingles)
    total, n = each.sum(), len(shingles)
    whole = mix(np.array([total + np.uint64(n)]))
    return np.concatenate([whole, mix(total - each + np.uint64(n - 1))]) if n > 1 and _needed(n, percent) < n else whole


def _differing_bits(a: str, b: str) -> Column:
    """Bits in which two bitmaps differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(BITMAP)), F.lit(0))


def _may_match(percent: int) -> Column:
    """Whether sizes and bitmaps of sets a and b allow the similarity."""
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    # Similar sets differ in at most (100 - percent) / (100 + percent) of their sizes' sum.
    return sizes & (_differing_bits("bits_a", "bits_b") * (100 + percent) <= (100 - percent) * (F.col("n_a") + F.col("n_b")))


def _side(rows: DataFrame, name: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """The rows with `set_id` named a or b, and their other columns named after it."""
    return rows.select(*keys, F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c not in ("set_id", *keys)))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar, by counting what they share."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                x, y = _restored(x.as_py()), _restored(y.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_may_match(percent))
    return both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a long, b long")


def _listed_sets(texts: DataFrame, chosen: DataFrame, size: int, words: int, percent: int) -> DataFrame:
    """One row per distinct set that may have a partner: `set_id`, `n`, `bits`, `shingles` and the `keys` of its lists and subsets.

    `texts` has the blocks' rows, `chosen` the `block` and `row_key` of one row for each set.
    """
    buckets, largest = bucket_count(size / 7), _largest_listing(percent)

    def own_sets(rows: pa.Table, chosen: pa.Table) -> Iterator[np.ndarray]:
        first = rows.filter(pc.is_in(rows.column("row_key"), chosen.column("row_key").combine_chunks()))
        seen = set()
        for shingles in shingle_sets(unsqueezed(first.column("text")), words):
            if len(shingles) and (name := _set_name(shingles)) not in seen:
                seen.add(name)
                yield shingles

    def counted(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]) >> COUNTED, return_counts=True)

    def ask(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        keys, counts = counted(list(own_sets(rows, chosen)))
        parts = [(bucket, _pack(keys[part], counts[part])) for bucket, part in by_bucket(keys << COUNTED, buckets)]
        block = rows.column("block")[0].as_py() if rows.num_rows else 0
        return pa.table({"block": pa.array([block] * len(parts), pa.int32()), "bucket": pa.array([b for b, _ in parts], pa.int32()), "keys": pa.array([k for _, k in parts], pa.binary())})

    def enlist(rows: pa.Table, more: pa.Table) -> pa.Table:
        chosen = more.filter(pc.is_valid(more.column("row_key")))
        answers = more.filter(pc.is_null(more.column("row_key")))
        sets = list(own_sets(rows, chosen))
        keys, _ = counted(sets)
        by_place = dict(zip(answers.column("bucket").to_pylist(), answers.column("answer"), strict=True))
        grades = np.frombuffer(b"".join(unsqueeze(by_place[b].as_py()) for b, _ in by_bucket(keys << COUNTED, buckets)), np.uint8)
        out = {"set_id": [], "n": [], "bits": [], "shingles": [], "keys": []}
        for shingles in sets:
            own = grades[np.searchsorted(keys, shingles >> COUNTED)]
            listed, places = _list_keys(shingles, own, percent)
            found = [{"key": k, "before": p, "subset": False, "cost": c} for k, p, c in zip(listed.view(np.int64).tolist(), places.tolist(), own[np.searchsorted(shingles, listed)].tolist(), strict=True)]
            if len(shingles) <= largest and np.count_nonzero(own) >= _needed(len(shingles), percent):
                found += [{"key": k, "before": 0, "subset": True, "cost": 1} for k in _subset_keys(shingles, percent).view(np.int64).tolist()]
            if found:
                out["set_id"].append(_set_name(shingles))
                out["n"].append(len(shingles))
                out["bits"].append(np.frombuffer(_bitmap(shingles), np.int64).tolist())
                out["shingles"].append(_stored(shingles))
                out["keys"].append(found)
        kinds = [("set_id", pa.int64()), ("n", pa.int32()), ("bits", pa.list_(pa.int64())), ("shingles", pa.binary()), ("keys", pa.list_(pa.struct([("key", pa.int64()), ("before", pa.int32()), ("subset", pa.bool_()), ("cost", pa.int32())])))]
        return pa.table(out, pa.schema(kinds))

    blocks = texts.groupBy("block")
    answers = meet(blocks.cogroup(chosen.groupBy("block")).applyInArrow(ask, "block int, bucket int, keys binary"), _rarity)
    more = chosen.unionByName(answers, allowMissingColumns=True)
    key = "struct<key: long, before: int, subset: boolean, cost: int>"
    return blocks.cogroup(more.groupBy("block")).applyInArrow(enlist, f"set_id long, n int, bits array<long>, shingles binary, keys array<{key}>")


def _subset_limit(keys: DataFrame, largest: int) -> int:
    """Up to which size sets list subsets: where that and the inverted lists of larger ones make the fewest rows."""
    costs = {(r.n, r.subset): r.cost for r in keys.where(F.col("n") <= largest).groupBy("n", "subset").agg(F.sum("cost").alias("cost")).collect()}
    total = lambda limit: sum(cost for (n, subset), cost in costs.items() if subset == (n <= limit))
    return min(range(largest + 1), key=total)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets that connect all of them: `a` and `b`. Pairs already connected by others may be missing."""
    keys = sets.select("set_id", "n", "bits", F.explode("keys").alias("k")).select("set_id", "n", "bits", "k.*")
    limit = _subset_limit(keys, _largest_listing(percent))
    # A set a little below the limit may be similar to one above it, which is found in lists alone.
    in_lists = ~F.col("subset") & (100 * F.col("n") >= percent * (limit + 1))
    postings = keys.where(F.col("subset") & (F.col("n") <= limit) | in_lists).drop("cost")
    at, profiles = ["subset", "key"], sets.drop("keys")

    left, links = postings.withColumn("root", F.col("set_id")), None
    for turn in range(HEAD_TURNS):
        # Flipping some bits of the ids orders them anew, so each of these heads is another one in a long list.
        masks = [F.lit(int(x)) for x in mix(_PLACES + np.uint64(turn)).view(np.int64)]
        flipped = [F.min(F.col("set_id").bitwiseXOR(x)).bitwiseXOR(x) for x in masks]
        heads = left.groupBy(*at).agg(F.array_distinct(F.array(*flipped)).alias("heads"), F.count("*").alias("size")).where("size > 1")
        headed = left.join(heads, at).select("set_id", "root", F.explode("heads").alias("head")).where("set_id <> head").distinct()
        apart = headed.join(left.select(F.col("set_id").alias("head"), F.col("root").alias("head_root")).distinct(), "head").where("root <> head_root")
        near_heads = apart.select(F.least("set_id", "head").alias("a"), F.greatest("set_id", "head").alias("b")).distinct()
        found = _verified(near_heads, profiles, percent).checkpoint()
        links = found if links is None else links.unionByName(found)

        roots = connected_components(links).withColumnRenamed("node", "set_id")
        rooted = postings.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        still_open = rooted.groupBy(*at).agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select(*at)
        left = rooted.join(still_open, at, "left_semi").checkpoint()
    shared = F.least(F.col("n_a") - F.col("before_a"), F.col("n_b") - F.col("before_b"))
    enough = shared * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))
    met = _side(left, "a", ("subset", "key")).join(_side(left, "b", ("subset", "key")), at)
    others = met.where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & (F.col("subset") | enough) & _may_match(percent))
    return links.unionByName(_verified(others.select("a", "b").distinct(), profiles, percent))


def row_key() -> Column:
    """The hash of doc_id and text that names a row; a null text counts as empty."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets share at least `percent` of their union.

    Returns `doc_id`, `n_shingles` (distinct shingles of `words` words, A-Z read as a-z),
    `component_id` (the least doc_id reachable over links between similar documents, itself
    included), `row_key`, a hash of doc_id and text that tells apart rows of one doc_id, and
    `root`, which names the group itself, whatever its doc_ids, and is null for a text without
    words. A text of fewer words is one shingle; one without words, empty or null has none
    and is linked with nothing. Repeated rows and copies are linked, every row is returned, and
    columns other than `doc_id` and `text` are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_name(x) if len(x) else None, len(x)) for x in shingle_sets(batch.column("text"), words)]
            ids, sizes = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "row_key", "block")), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], names=["doc_id", "row_key", "block", "set_id", "n_shingles"])

    shared_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = text_bytes(rows)
    texts = with_blocks(rows, size).withColumn("row_key", row_key())
    known = texts.mapInArrow(identify, "doc_id long, row_key long, block int, set_id long, n_shingles long").checkpoint()
    chosen = known.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("block", "row_key")).alias("row")).select("row.block", "row.row_key")
    sets = _listed_sets(with_squeezed_text(texts.select("block", "row_key", "text")), chosen, size, words, percent).checkpoint()

    roots = connected_components(_links(sets, percent)).withColumnRenamed("node", "set_id")
    least = known.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least")).join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    labels = least.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "component_id", "root")
    return known.join(labels, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row_key", "root")
