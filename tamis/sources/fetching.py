"""Copy input files out of storage that only Spark's readers can access.

This covers storage with a Hadoop connector but no Arrow filesystem, or with credentials set in the Spark session
config. Executors read the files with Spark's ``binaryFile`` source, so no content passes through the driver or a
shuffle. That source loads one whole file at a time and fails the job on files of 2 GB or more.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tamis.filesystem import FileInfo
from tamis.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps a source path to the destination filesystem and the path within it.
Destination = Callable[[str], tuple[FileSystem, str]]


def fetch_files(
    spark: SparkSession, files: Sequence[FileInfo], destination: Destination
) -> None:
    """Copy each file byte for byte to ``destination(path)``. Raise ``OSError`` if Spark skips any file."""
    empty_files = pa.table(
        {
            "path": pa.array(
                [file.path for file in files if not file.n_bytes], pa.string()
            )
        }
    )
    contents = spark.createDataFrame(empty_files).withColumn("content", lit(b""))
    if non_empty_paths := [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files if file.n_bytes
    ]:
        binary_df = spark.read.load(
            non_empty_paths, "binaryFile", recursiveFileLookup=True
        )
        contents = binary_df.select("path", "content").union(contents)
    n_copied = contents.mapInArrow(
        partial(_write_copies, destination=destination), "path string"
    ).count()
    if n_copied != len(files):
        raise OSError(
            f"Spark read {n_copied} of {len(files)} files; it ignores names that mark unfinished ones."
        )


def _write_copies(
    batches: Iterator[pa.RecordBatch], destination: Destination
) -> Iterator[pa.RecordBatch]:
    """Write each copy to a unique temp file and rename it, so a failed task attempt never leaves a partial copy."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            fs, fs_path = destination(path)
            temp_path = f"{fs_path}.{uuid.uuid4().hex}"
            fs.create_dir(fs_path.rpartition("/")[0])
            with fs.open_output_stream(temp_path, compression=None) as sink:
                sink.write(content.as_buffer())
            fs.move(temp_path, fs_path)
        yield batch.select(["path"])
