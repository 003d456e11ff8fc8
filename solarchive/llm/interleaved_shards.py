"""Shards that all have the mixture of sources of the whole corpus.

The rows of each source are shuffled by a seed and ranked. A row's fractional rank is its
rank divided by its source's size, so sorting by it spreads every source evenly over the
corpus, and cutting that order into stretches of equal length gives shards of equal mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.llm.ranks import with_places


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Adds `shard`, from 0, and `slot`, the place in the shard, also from 0 and without gaps.

    Shards differ by one row at most, and a source's rows in two shards by a few. Rows without a
    source form a source of their own. The shuffle depends on `seed` and `key` alone; rows with
    equal keys are put in an arbitrary order. With fewer rows than shards some shards stay empty.
    All other columns are kept; those already named `shard` or `slot` are replaced. Every column
    moves with the sort, so select the short ones first and join the texts afterwards.
    """
    shuffled = with_places(docs, F.col(source).cast("string"), [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)])
    fraction = (2 * F.col("place") + 1) / (2 * F.col("group_size"))
    spread = with_places(shuffled.select("row", "group", fraction.alias("fraction")), F.lit(0), [F.col("fraction"), F.xxhash64(F.lit(seed), "group")])
    shard = F.floor(F.col("place") * shards / F.col("group_size"))
    first = F.floor((shard * F.col("group_size") + (shards - 1)) / shards)
    kept = [F.col(f"row.row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return spread.select(*kept, shard.cast("int").alias("shard"), (F.col("place") - first).cast("long").alias("slot"))
