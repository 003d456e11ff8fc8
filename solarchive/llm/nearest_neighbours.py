"""Approximate nearest neighbours by inner product, with a graph built by NN-descent.

Every vector starts with the best of a few random groups as neighbours. Rounds of descent
then look at the neighbours of neighbours, which are likely to be near as well. Queries walk the
graph greedily: each opens the nearest nodes it has found and not opened yet, and meets
their neighbours. Both go on until a round finds few nearer nodes, and queries open
more nodes at a time in a larger graph. A node keeps its neighbours' vectors in one byte a value beside their ids, so
that opening one takes a single join; the nearest found are compared again exactly.

Equal vectors are one node, so copies cost nothing and crowd out no other neighbours.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarchive.session import shared_dir

#: Nodes compared with each other when the graph is begun, and nodes of a block of the graph.
GROUP = 3000
#: Neighbours that a node keeps, and how many others may keep it as theirs.
DEGREE = 20
MOST_LINKED = 40

#: Descents and the queries' walks end when a round replaces less than this share of the nearest nodes. A rough graph
#: is enough, because queries open many nodes of it.
ROUGH, SETTLED = 0.1, 0.005
#: Up to so many nodes a query opens as many at a time as asked for; beyond, more by the fourth root of their number.
NARROW = 10_000

WALKERS = "node long, vector binary, ids array<long>, scores array<float>, opened array<boolean>, fresh int"
# Walkers ask and hear in packs: those of one part that open nodes of one block. `counts` tells how many ids belong to each.
ASKED = "part int, block int, nodes array<long>, floors array<float>, vectors binary, counts array<int>, ids array<long>"
REPLIES = "part int, nodes array<long>, counts array<int>, found array<long>, near array<float>"

_NUMBERS, _SCORES = pa.list_(pa.int64()), pa.list_(pa.float32())
ASKED_FIELDS = [pa.field(*x) for x in (("part", pa.int32()), ("block", pa.int32()), ("nodes", _NUMBERS), ("floors", _SCORES), ("vectors", pa.binary()), ("counts", pa.list_(pa.int32())), ("ids", _NUMBERS))]
REPLY_FIELDS = [pa.field(*x) for x in (("part", pa.int32()), ("nodes", _NUMBERS), ("counts", pa.list_(pa.int32())), ("found", _NUMBERS), ("near", _SCORES))]


def _floats(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors stored as 32-bit floats, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _place(column: str | Column, count: int, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(count)).cast("int")


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values) if values else [], kind))


def _begin(nodes: DataFrame, groups: int, rounds: int = 3) -> DataFrame:
    """Each node's best neighbours within `rounds` random groups: `node`, `other` and `score`."""

    def compare(rows: pa.Table) -> pa.Table:
        ids, vectors = rows.column("node").to_numpy(), _floats(rows.column("vector"))
        k = min(DEGREE, len(ids) - 1)
        out = []
        for first in range(0, len(ids) if k else 0, 500):
            scores = vectors[first : first + 500] @ vectors.T
            scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            out.append((np.repeat(ids[first : first + 500], k), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
        node, other, score = map(np.concatenate, zip(*out, strict=True)) if out else (ids[:0], ids[:0], np.zeros(0, np.float32))
        return pa.table({"node": node, "other": other, "score": score.astype(np.float32)})

    dealt = nodes.select("node", "vector", F.explode(F.array(*[F.struct(F.lit(i).alias("round"), _place("node", groups, i + 1).alias("group")) for i in range(rounds)])).alias("g"))
    return dealt.select("node", "vector", "g.*").groupBy("round", "group").applyInArrow(compare, "node long, other long, score float")


def _best(edges: DataFrame, by: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), F.xxhash64("node", "other")))
    return edges.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def _graph(nodes: DataFrame, edges: DataFrame, blocks: int) -> DataFrame:
    """For each node its links in either direction, with the linked vectors as bytes and their scale."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _floats(pa.chunked_array([batch.column("vector")])) if batch.num_rows else np.zeros((0, 1), np.float32)
            scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
            codes = np.rint(vectors / scale).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(scale.ravel()), pa.array([x.tobytes() for x in codes], pa.binary())], names=["other", "scale", "code"])

    one_way = _best(edges, "other", MOST_LINKED).select("node", "other")
    links = one_way.unionByName(one_way.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    coded = links.join(nodes.mapInArrow(shorten, "other long, scale float, code binary"), "other")
    return coded.groupBy("node").agg(F.collect_list(F.struct("other", "scale", "code")).alias("links")).withColumn("block", F.pmod("node", F.lit(blocks)).cast("int")).checkpoint()


def _walk(walkers: DataFrame, graph: DataFrame, blocks: int, opening: int, keep: int, nearest: int) -> DataFrame:
    """Lets each walker open its `opening` nearest nodes not opened yet, and keep the `keep` nearest nodes that it knows then.

    `fresh` counts those among its `nearest` nearest that it did not know before.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, floors = [], []
            for ids, scores, opened in zip(*(batch.column(c) for c in ("ids", "scores", "opened")), strict=True):
                ids, known = ids.values.to_numpy(), scores.values.to_numpy()
                scores = np.where(opened.values.to_numpy(zero_copy_only=False), -np.inf, known)
                best = np.argsort(-scores, kind="stable")[:opening]
                wanted.append(ids[best[scores[best] > -np.inf]])
                floors.append(known.min() if len(known) >= keep else -np.inf)
            row, ids = np.repeat(np.arange(len(batch)), [len(x) for x in wanted]), np.concatenate([np.zeros(0, np.int64), *wanted])
            nodes, vectors, floors = batch.column("node").to_numpy(), batch.column("vector"), np.array(floors, np.float32)
            part, block = nodes[row] % blocks, ids % blocks
            order = np.lexsort((row, block, part))
            row, ids, pack = row[order], ids[order], (part * blocks + block)[order]
            edges = [*np.flatnonzero(np.diff(pack, prepend=-1)), len(ids)]
            out = []
            for start, end in zip(edges, edges[1:], strict=False):
                walkers, counts = np.unique(row[start:end], return_counts=True)
                own = b"".join(vectors.take(pa.array(walkers)).to_pylist())
                out.append((pack[start] // blocks, pack[start] % blocks, nodes[walkers], floors[walkers], own, counts, ids[start:end]))
            columns = zip(*out, strict=True) if out else [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ASKED_FIELDS, strict=True)], schema=pa.schema(ASKED_FIELDS))

    def reply(links: pa.Table, asked: pa.Table) -> pa.Table:
        rows = links.column("links").combine_chunks()
        offsets, flat = rows.offsets.to_numpy(), rows.flatten()
        others = flat.field("other").to_numpy()
        codes = np.frombuffer(b"".join(flat.field("code").to_pylist()), np.int8).reshape(len(others), -1)
        scale = flat.field("scale").to_numpy()
        ids = links.column("node").to_numpy()
        order = np.argsort(ids)
        offsets = offsets - offsets[0]
        out = []
        for part, nodes, floors, vectors, counts, wanted in zip(*(asked.column(c).to_pylist() if c in ("part", "vectors") else asked.column(c) for c in ("part", "nodes", "floors", "vectors", "counts", "ids")), strict=True):
            vectors = np.frombuffer(vectors, np.float32).reshape(len(nodes), -1)
            at = order[np.searchsorted(ids[order], wanted.values.to_numpy())] if len(ids) else np.zeros(0, int)
            heard = []
            for vector, floor, own in zip(vectors, floors.values.to_numpy(), np.split(at, np.cumsum(counts.values.to_numpy())[:-1]), strict=True):
                places = np.concatenate([np.zeros(0, int), *(np.arange(offsets[i], offsets[i + 1]) for i in own)])
                scores = codes[places].astype(np.float32) @ vector * scale[places] if len(places) else np.zeros(0, np.float32)
                near = scores > floor  # others would not be kept
                found, first = np.unique(others[places[near]], return_index=True)
                scores = scores[near][first]
                best = np.argsort(-scores)[:keep]
                heard.append((found[best], scores[best]))
            found, near = (np.concatenate(x) for x in zip(*heard, strict=True))
            out.append((part, nodes.values.to_numpy(), [len(x) for x, _ in heard], found, near))
        columns = zip(*out, strict=True) if out else [()] * 5
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, REPLY_FIELDS, strict=True)], schema=pa.schema(REPLY_FIELDS))

    def learn(known: pa.Table, replies: pa.Table) -> pa.Table:
        more: dict[int, list] = {}
        for pack in zip(*(replies.column(c) for c in ("nodes", "counts", "found", "near")), strict=True):
            nodes, counts, found, near = (x.values.to_numpy() for x in pack)
            ends = np.cumsum(counts)
            for node, start, end in zip(nodes.tolist(), ends - counts, ends, strict=True):
                more.setdefault(node, []).append((found[start:end], near[start:end]))
        columns, fresh = {"ids": [], "scores": [], "opened": []}, []
        for node, ids, scores, opened in zip(known.column("node").to_pylist(), *(known.column(c) for c in columns), strict=True):
            before = len(ids)
            ids, scores, opened = ids.values.to_numpy(), scores.values.to_numpy(), opened.values.to_numpy(zero_copy_only=False).copy()
            left = np.argsort(-np.where(opened, -np.inf, scores), kind="stable")[:opening]
            opened[left] = True
            found = more.get(node, [])
            ids = np.concatenate([ids, *(x for x, _ in found)])
            scores = np.concatenate([scores, *(x for _, x in found)])
            opened = np.concatenate([opened, np.zeros(len(ids) - len(opened), bool)])
            _, first = np.unique(ids, return_index=True)
            first = np.sort(first)
            best = first[np.argsort(-scores[first], kind="stable")[:keep]]
            fresh.append(int(np.count_nonzero(best[:nearest] >= before)))
            for name, values in zip(columns, (ids, scores, opened), strict=True):
                columns[name].append(values[best])
        kinds = (pa.int64(), pa.float32(), pa.bool_())
        return pa.table({"node": known.column("node"), "vector": known.column("vector")} | {c: _lists(v, k) for (c, v), k in zip(columns.items(), kinds, strict=True)} | {"fresh": pa.array(fresh, pa.int32())})

    asked = walkers.mapInArrow(ask, ASKED)
    replies = graph.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(reply, REPLIES)
    part = F.pmod("node", F.lit(blocks)).cast("int").alias("part")
    return walkers.select("*", part).groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(learn, WALKERS)


def _walkers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each of the nodes with what its own edges lead to; it knows itself, too."""
    lists = edges.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("score", "other")), False).alias("e"))
    known = nodes.join(lists, "node", "left").withColumn("e", F.coalesce("e", F.array().cast("array<struct<score: float, other: long>>")))
    ids, scores = F.concat(F.array("node"), F.col("e.other")), F.concat(F.array(F.lit(-1e30).cast("float")), F.col("e.score"))
    return known.select("node", "vector", ids.alias("ids"), scores.alias("scores"), F.transform(ids, lambda _: F.lit(False)).alias("opened"), F.lit(0).alias("fresh"))


def _settled(walkers: DataFrame, near: int, share: float) -> bool:
    """Whether the last walk replaced less than `share` of the nearest nodes."""
    return (walkers.agg(F.avg("fresh")).first()[0] or 0) < share * near


def _release(spark: SparkSession) -> None:
    """Lets Spark delete what earlier rounds shuffled and, if it is set to, checkpointed: it does so once their plans have left the memory."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20, descents: int = 2, steps: int = 6, opening: int = 150) -> DataFrame:
    """The `count` nearest vectors found for each row that `queries` selects, itself left out.

    Reads `vec_id` and `embedding`, of equal lengths, and returns `query_id`, `rank` (from 1),
    `vec_id` and `score`: the inner product in double precision, ties to the smaller vec_id.
    Rows whose vector is null, empty or zero, or holds a null or non-finite value, take no part;
    of rows with the same vec_id and vector, one does. With fewer vectors all are returned.
    `descents` and `steps` are the least numbers of rounds. More of them or a larger `opening`
    find more of the true neighbours and take longer.
    """
    shared_dir(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["vec_id", "asks"]).append_column("vector", pa.array([np.array(x, np.float32).tobytes() for x in batch.column("embedding").to_pylist()], pa.binary()))

    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks")).where(whole)
    rows = usable.mapInArrow(pack, "vec_id long, asks boolean, vector binary").withColumn("node", F.xxhash64("vector")).distinct().checkpoint()
    # As many copies as can be asked for, and one more for a query among them.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = rows.select("node", "vec_id", "vector").withColumn("copy", copy).where(F.col("copy") <= count + 1)
    nodes = copies.where("copy = 1").select("node", "vector").checkpoint()
    size = nodes.count()
    blocks = max(1, math.ceil(size / GROUP))
    opening = math.ceil(opening * max(1, size / NARROW) ** 0.25)

    edges = _best(_begin(nodes, blocks).distinct(), "node", DEGREE)
    done, settled = 0, blocks == 1  # in a single group, all have been compared
    while not settled:
        edges = edges.checkpoint()
        _release(vectors.sparkSession)
        graph = _graph(nodes, edges, blocks)
        moved = _walk(_walkers(nodes, edges), graph, blocks, opening=8, keep=DEGREE + 1, nearest=DEGREE).checkpoint()
        done += 1
        settled = done >= descents and _settled(moved, DEGREE, ROUGH)
        pairs = moved.select("node", F.explode(F.arrays_zip("ids", "scores")).alias("e")).select("node", F.col("e.ids").alias("other"), F.col("e.scores").alias("score"))
        edges = pairs.where("node <> other")
    edges = edges.checkpoint()
    graph = _graph(nodes, edges, blocks)
    asking = nodes.join(rows.where("asks").select("node").distinct(), "node", "left_semi")
    walkers = _walkers(asking, edges)
    done, settled = 0, False
    while not settled:
        walkers = _walk(walkers, graph, blocks, opening, keep=max(4 * count, 3 * opening), nearest=count).checkpoint()
        _release(vectors.sparkSession)
        done += 1
        settled = blocks == 1 or done >= steps and _settled(walkers, count, SETTLED)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(np.frombuffer(a.as_py(), np.float32).astype(float) @ np.frombuffer(b.as_py(), np.float32).astype(float)) for a, b in zip(batch.column("vector"), batch.column("other_vector"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("other"), pa.array(scores, pa.float64())], names=["node", "other", "score"])

    near = F.slice(F.array_distinct(F.concat(F.array("node"), "ids")), 1, 3 * count + 1)
    found = walkers.select("node", "vector", F.explode(near).alias("other")).join(nodes.select(F.col("node").alias("other"), F.col("vector").alias("other_vector")), "other")
    measured = found.select("node", "other", "vector", "other_vector").mapInArrow(measure, "node long, other long, score double")
    ordered = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    best = measured.join(copies.select(F.col("node").alias("other"), "vec_id"), "other").withColumn("place", F.row_number().over(ordered)).where(F.col("place") <= count + 1)
    lists = best.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    asked = rows.where("asks").select("node", F.col("vec_id").alias("query_id")).join(lists, "node")
    own = F.slice(F.filter("best", lambda x: x.vec_id != F.col("query_id")), 1, count)
    return asked.select("query_id", F.posexplode(own).alias("rank", "b")).select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score")
