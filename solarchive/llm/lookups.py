"""Corpus-wide lookups of keys that tasks compute from text.

Rows are dealt to blocks of a few megabytes of text. Each block asks about its distinct keys
once, as packed arrays; the keys are dealt by value to buckets, where those of all blocks
meet, and each block gets its answers back. However common a key is, a bucket sees it at
most a few times for each block, so no key makes a task large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block and keys in a bucket, about.
BLOCK_BYTES = 8_000_000
BUCKET_KEYS = 250_000


def text_bytes(docs: DataFrame) -> int:
    """Bytes of the column `text` in all rows."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Adds `block`, by a hash of `doc_id` and `text`, for `size` bytes of text in all."""
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / BLOCK_BYTES) or 1)).cast("int"))


def bucket_count(keys: float) -> int:
    return max(1, math.ceil(keys / BUCKET_KEYS))


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The stretch of the sorted keys that belongs to each bucket. A bucket holds a range of key values."""
    places = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    edges = np.searchsorted(places, np.arange(buckets + 1, dtype=np.uint64))
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b)


def meet(asked: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Answers rows of `block`, `bucket` and `keys`: `answer` turns all packed keys of a bucket into a packed answer for each, in order."""

    def reply(rows: pa.Table) -> pa.Table:
        found = answer([x.as_py() for x in rows.column("keys")])
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "answer": pa.array(found, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(reply, "block int, bucket int, answer binary")


def squeeze(data: bytes) -> bytes:
    """Compresses packed values for a shuffle."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def with_squeezed_text(rows: DataFrame) -> DataFrame:
    """Compresses each `text`, which then takes about a third less room in a shuffle than by Spark's own compression."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = pa.array([squeeze(x.as_buffer()) for x in batch.column("text")], pa.binary())
            yield batch.set_column(place, "text", texts)

    return rows.mapInArrow(shrink, rows.limit(0).withColumn("text", F.lit(None).cast("binary")).schema)


def unsqueezed(texts: pa.ChunkedArray) -> pa.Array:
    """The texts of a column that `with_squeezed_text` made."""
    return pa.array([unsqueeze(x.as_py()) for x in texts], pa.large_binary())
