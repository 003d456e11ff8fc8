"""A Merkle manifest of a dataset: one root for all rows, and for each row the proof that it belongs there.

A row's leaf is a digest of its fields. The leaves of each source, in order, form a tree whose
nodes hash up to `fanout` digests; the sources' roots form one more tree above them. All
digests are SHA-256 in lowercase hex, and a node hashes its children's hex texts in a row.

Leaves are dealt to blocks of `fanout` ** 3 neighbours, each of which builds its own subtree.
Then the blocks swap roots in rounds, like a butterfly: in each round the blocks that hold the
same place in sibling subtrees meet, and all of them hash the parent. After the last round every
block has the siblings of all its ancestors, and nothing has to be sent down the tree again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarchive.llm.ranks import with_places
from solarchive.session import new_output_dir

DIGEST = 64
BLOCK_LEVELS = 3
PROOF = "array<struct<before string, after string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row's fields: `-` for a null, else its length in UTF-8 bytes, `:` and the value as text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its ancestors give."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf's siblings up, each level from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), "")


def _levels(leaves: list[str], tree_size: int, fanout: int) -> list[str]:
    """The digests of each level of a block's subtree, joined; the last level has one. A tree that is smaller than a block ends at its root."""
    levels, step = ["".join(leaves)], DIGEST * fanout
    while tree_size > 1 and len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append("".join(hashlib.sha256(below[i : i + step].encode()).hexdigest() for i in range(0, len(below), step)))
        tree_size = -(-tree_size // fanout)
    return levels


def exchange(members: DataFrame, fanout: int) -> DataFrame:
    """Takes all members of each tree to its root. Adds `proof`; `value` becomes the root.

    `members` has `tree`, `member` (from 0, without gaps), `members` (their number in the tree) and
    `value`. In each round a member meets those in the same place of the sibling subtrees. The last
    subtree may be smaller; its members then also stand in for the places that it lacks.
    """
    most = members.agg(F.max("members")).first()[0] or 0
    state, span = members.withColumn("proof", F.array().cast(PROOF)), 1
    while span < most:
        node = F.floor(F.col("member") / span)
        below = F.least(F.lit(span), F.col("members") - node * span)
        place = F.col("member") % span
        places = F.when(node % fanout > 0, F.sequence(place, F.lit(span - 1).cast("long"), below)).otherwise(F.array(place))
        sent = state.select("*", node.alias("node"), F.explode(places).alias("place"))
        own = F.when(F.col("place") == F.col("member") % span, F.struct("member", "proof")).alias("own")
        met = sent.groupBy("tree", "members", F.floor(F.col("node") / fanout).alias("run"), "place").agg(F.sort_array(F.collect_list(F.struct("node", "value", own))).alias("nodes"))
        values = F.col("nodes.value")
        each = met.select("tree", "members", values.alias("values"), F.posexplode("nodes").alias("at", "one")).where("one.own is not null")
        level = F.struct(
            F.array_join(F.slice("values", F.lit(1), F.col("at")), "").alias("before"),
            F.array_join(F.slice("values", F.col("at") + 2, F.lit(fanout)), "").alias("after"),
        )
        grows = F.col("members") > span
        state = each.select(
            "tree", F.col("one.own.member").alias("member"), "members",
            F.when(grows, F.sha2(F.array_join("values", ""), 256)).otherwise(F.col("one.value")).alias("value"),
            F.when(grows, F.concat("one.own.proof", F.array(level))).otherwise(F.col("one.own.proof")).alias("proof"),
        )
        span *= fanout
    return state


def build_manifest(leaves: DataFrame, fanout: int = 16, source: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Adds `subroot` (of the row's source), `root` (of all rows) and `proof` to rows that have a leaf digest.

    `proof` has an entry for each level up to the root: the digests before and after the row's
    ancestor, joined (see `fold`). Leaves ascend by `key`, then by their digest, nulls first; sources
    are in bytewise order, rows without one first. A single leaf or source is its own root. Repeated
    rows are leaves of their own. Other columns are kept, so select the short ones; those named like
    an added one are replaced. An empty table gives no rows.
    """
    spark = leaves.sparkSession
    size = fanout**BLOCK_LEVELS
    placed = with_places(leaves, F.col(source).cast("string"), [F.col(key), F.col(leaf)]).select(
        "row", F.struct("group").alias("tree"), F.floor(F.col("place") / size).alias("member"), F.col("place").alias("place"), "group_size"
    )

    def subtree(rows: pa.Table) -> list[str]:
        return _levels(rows.column("leaf").to_pylist(), rows.column("group_size")[0].as_py(), fanout)

    def block_root(rows: pa.Table) -> pa.Table:
        return pa.table({x: rows.column(x)[:1] for x in ("tree", "member", "group_size")} | {"value": [subtree(rows.sort_by("place"))[-1]]})

    def add_proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels, upper = subtree(rows)[:-1], above.column("proof")[0].as_py()
        before, after = [], []
        for i in range(len(rows)):
            for level in levels:
                run = i // fanout * fanout * DIGEST
                before.append(level[run : i * DIGEST])
                after.append(level[(i + 1) * DIGEST : run + fanout * DIGEST])
                i //= fanout
            before += [x["before"] for x in upper]
            after += [x["after"] for x in upper]
        depth = len(levels) + len(upper)
        entries = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(range(0, depth * len(rows) + 1, depth) if depth else [0] * (len(rows) + 1), pa.int32()), entries)
        same = lambda name: pa.array([above.column(name)[0].as_py()] * len(rows), pa.string())
        return pa.table({"row": rows.column("row"), "subroot": same("subroot"), "root": same("root"), "proof": proof})

    named = placed.withColumn("leaf", F.col(f"row.`{leaf}`"))
    folder = new_output_dir(spark, "block_roots")
    block_type = "tree struct<group:string>, member long, group_size long, value string"
    named.select("tree", "member", "place", "group_size", "leaf").groupBy("tree", "member").applyInArrow(block_root, block_type).write.parquet(folder)
    blocks = spark.read.parquet(folder).select("tree", "member", F.ceil(F.col("group_size") / size).alias("members"), "value")
    in_source = exchange(blocks, fanout)
    tops = with_places(in_source.where("member = 0").select("tree", "value"), F.lit(0), [F.col("tree.group")])
    sources = exchange(tops.select(F.lit(0).alias("tree"), F.col("place").alias("member"), F.col("group_size").alias("members"), "row.value"), fanout)
    roots = tops.select("place", "row.tree").join(sources.select(F.col("member").alias("place"), F.col("value").alias("root"), F.col("proof").alias("upper")), "place")
    above = in_source.join(roots, "tree").select("tree", "member", F.col("value").alias("subroot"), "root", F.concat("proof", "upper").alias("proof"))
    added = T.StructType.fromDDL(f"subroot string, root string, proof {PROOF}")
    found = named.groupBy("tree", "member").cogroup(above.groupBy("tree", "member")).applyInArrow(add_proofs, T.StructType([T.StructField("row", leaves.schema), *added]))
    kept = [F.col(f"row.`{c}`") for c in leaves.columns if c.lower() not in added.names]
    return found.select(*kept, *added.names)
