"""Places of rows in a sorted order, at any size.

Spark deals the rows to ranges of the order. Each range numbers its own rows, and only the
counts of each range are added up, so no group of rows has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarchive.session import new_output_dir


def with_places(rows: DataFrame, group: Column, order: Sequence[Column]) -> DataFrame:
    """Columns `row` (all of the caller's columns as one struct), `group`, `place` (from 0 in the group's order) and `group_size`.

    Groups may be null and of any size. Rows equal in `order` get places in an arbitrary but fixed order.
    """
    spark = rows.sparkSession
    dealt = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), group.alias("group"), *[c.alias(f"o{i}") for i, c in enumerate(order)])
    keys = ["group", *[f"o{i}" for i in range(len(order))], "turn"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_output_dir(spark, "places")
    # Spark samples the keys before it deals the rows. Storing them first keeps it from working out `rows` twice.
    # Rows that are equal in all of the order may be many; their turn lets ranges cut between them.
    dealt.withColumn("turn", F.monotonically_increasing_id()).write.parquet(f"{folder}/keys")
    ordered = spark.read.parquet(f"{folder}/keys").repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ordered.select("row", "group", F.monotonically_increasing_id().alias("at")).write.parquet(f"{folder}/sorted")
    stored = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("at", 33))
    counts = stored.groupBy("part", "group").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(F.col("part").alias("p"), F.col("group").alias("g"), (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("group_size"))
    joined = stored.join(starts, (F.col("part") == F.col("p")) & F.col("group").eqNullSafe(F.col("g")))
    return joined.select("row", "group", (F.col("at") + F.col("shift")).alias("place"), "group_size")
