"""File sinks: one named, ordered text file per key, written and put in place by the executors.

Lines are hash-partitioned by file name and sorted by line number within each task, so every
file is written by exactly one task, in order, with LF endings. The task writes it under a
name of its own in a staging folder and then moves it over any earlier file of its final name:
no partial file ever sits under a final name, a repeated task puts the same bytes there again,
and the driver's work does not grow with the number of files.

Tasks reach the folder through pyarrow's file systems: local or mounted paths, `s3`, `gs`,
`abfs` and, with libhdfs on the executors, `hdfs`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WRITTEN = "name string, n_lines long, n_bytes long"
WITHDRAWN = "_withdrawn"


def _uri(folder: str) -> str:
    """The folder as pyarrow names it."""
    return folder.rstrip("/").replace("s3a://", "s3://", 1)


def _file_writer(folder: str, staging: str, gzipped: bool, suffix: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the files of one partition of sorted (name, line) rows; gives each file's name, lines and bytes before compression."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        name = sink = None
        n_lines = n_bytes = 0

        def finished() -> pa.RecordBatch:
            sink.close()
            target = f"{root}/{name}{suffix}"
            files.create_dir(target.rpartition("/")[0], recursive=True)
            files.move(part, target)
            return pa.RecordBatch.from_pydict({"name": [name], "n_lines": pa.array([n_lines], pa.int64()), "n_bytes": pa.array([n_bytes], pa.int64())})

        for batch in batches:
            names, lines = batch.column("name"), batch.column("line").to_pylist()
            runs = names.dictionary_encode().indices.to_numpy()
            edges = [0, *((runs[1:] != runs[:-1]).nonzero()[0] + 1).tolist(), len(lines)] if lines else [0]
            for first, last in zip(edges, edges[1:], strict=False):
                if names[first].as_py() != name:
                    if sink is not None:
                        yield finished()
                    name, n_lines, n_bytes = names[first].as_py(), 0, 0
                    files.create_dir(f"{root}/{staging}", recursive=True)
                    part = f"{root}/{staging}/{uuid.uuid4().hex}"
                    sink = files.open_output_stream(part, compression="gzip" if gzipped else None)
                text = "".join(f"{line or ''}\n" for line in lines[first:last]).encode()
                sink.write(text)
                n_lines, n_bytes = n_lines + last - first, n_bytes + len(text)
        if sink is not None:
            yield finished()

    return write


def write_named_text(lines: DataFrame, name_col: str, order_col: str, text_col: str, out_dir: str,
                     gzipped: bool = False, suffix: str = "", n_files: int | None = None) -> DataFrame:
    """Writes one text file `out_dir/<name><suffix>` per distinct `name_col`, lines in `order_col` order.

    With their number `n_files`, there are as many tasks as files, so that the lines which a
    task sorts stay few however many files there are.
    Returns one row per written file: `name`, `n_lines` and `n_bytes` (uncompressed
    UTF-8 bytes including one LF per line). Files of other names stay as they are.
    """
    spark = lines.sparkSession
    folder, run = _uri(out_dir), uuid.uuid4().hex[:12]
    ordered = (
        lines.select(F.col(name_col).alias("name"), F.col(order_col).alias("place"), F.col(text_col).alias("line"))
        .repartition(*([] if n_files is None else [max(n_files, 1)]), "name")
        .sortWithinPartitions("name", "place")
        .select("name", "line")
    )
    written = f"{out_dir.rstrip('/')}/_written-{run}"
    ordered.mapInArrow(_file_writer(folder, f"_staging-{run}", gzipped, suffix), WRITTEN).write.parquet(written)
    files, root = fs.FileSystem.from_uri(folder)
    if files.get_file_info(f"{root}/_staging-{run}").type == fs.FileType.Directory:
        files.delete_dir(f"{root}/_staging-{run}")  # made above; holds only what stopped tasks left
    return spark.read.schema(WRITTEN).parquet(written)


def remove_folder(folder: str) -> None:
    """Deletes a folder that the caller made in this run."""
    files, root = fs.FileSystem.from_uri(_uri(folder))
    files.delete_dir(root)


def withdraw(out_dir: str, names: DataFrame) -> int:
    """Moves earlier files of these names from `out_dir` into its subfolder `_withdrawn`; none is deleted. Returns their number."""
    folder, kept = _uri(out_dir), WITHDRAWN

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            moved = [n for n in batch.column(0).to_pylist() if files.get_file_info(f"{root}/{n}").type == fs.FileType.File]
            for name in moved:
                files.create_dir(f"{root}/{kept}/{name}".rpartition("/")[0], recursive=True)
                files.move(f"{root}/{name}", f"{root}/{kept}/{name}")
            yield pa.RecordBatch.from_pydict({"name": pa.array(moved, pa.string())})

    return names.toDF("name").distinct().mapInArrow(move, "name string").count()
