"""An index of CSV record boundaries that lets tasks read a file of any size in parallel without shuffling its text.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know whether it is inside a
quoted field. Here each block is scanned for both initial quote states and validated against the file's encoding.
Chaining the small per-block summaries resolves the actual states and yields byte ranges aligned to record boundaries.

Compressed files are not splittable, so one task decompresses each into the shared scratch directory, and the ranges
point to that copy. A file with any error gets a status but no ranges, so none of its records are ever read.
"""

from __future__ import annotations

import io
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fnmatch import translate
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamis.filesystem import qualify_path
from tamis.runtime import (
    materialize,
    observe_metrics,
    new_scratch_path,
    register_pickle_by_value,
    task_count_for_bytes,
)
from tamis.sources.delimited import split_csv_fields
from tamis.sources.folders import (
    DAMAGED,
    EMPTY,
    LOADED,
    SKIPPED,
    FolderListing,
    Locator,
    UnusableFileError,
)
from tamis.sources.record_bounds import find_record_bounds
from tamis.sources.unpacking import (
    codec_name,
    detect_compression,
    decoded,
    is_splittable,
    iter_utf8_chunks,
)

register_pickle_by_value(__name__)

MIN_BLOCK_BYTES = 1 << 18
MAX_BLOCK_BYTES = 4 << 20
# Each record is held as a single value in one task. Only an unclosed quote produces a record this large.
MAX_RECORD_BYTES = 256 << 20
DEFAULT_ENCODING = "utf-8"

# One encoding for all files, a mapping of glob pattern to encoding, or a DataFrame of ``file_name`` and ``encoding``.
Encodings = str | Mapping[str, str] | DataFrame

_FILE = ", ".join(
    f"{name} string"
    for name in "path file_name encoding compression status reason header".split()
)
_READING = "struct<start: bigint, n_records: bigint, is_left_open: boolean>"
_SURVEY = f"{_FILE}, copy string, block bigint, end bigint, readings array<{_READING}>"
_RANGE = "struct<path: string, codec: string, start: bigint, end: bigint, first_no: bigint, n_records: bigint>"
_ENTRY = f"{_FILE}, n_records bigint, byte_range {_RANGE}"
_ROWS_PER_BATCH = 1024
_BYTES_PER_ROW = 1 << 17


@dataclass(frozen=True)
class CsvIndex:
    """A folder's CSV index: ``files`` has one row per file, and ``ranges`` has the byte ranges of the loaded files.

    Every file has ``path``, ``file_name``, ``encoding``, ``compression`` and ``status``. Loaded files also have a
    ``header`` array and ``n_records``; all others have a ``reason``.
    """

    files: DataFrame
    ranges: DataFrame
    n_bytes: int
    separator: str
    locate: Locator

    @property
    def loaded(self) -> DataFrame:
        """The ``path``, ``file_name`` and ``header`` of each readable file."""
        return self.files.where(col("status") == LOADED).select(
            "path", "file_name", "header"
        )

    @property
    def unloaded(self) -> DataFrame:
        """The ``path``, ``status`` and ``reason`` of each file that was not loaded."""
        return self.files.where(col("status") != LOADED).select(
            "path", "status", "reason"
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Explode ``files`` into one row per ``record`` of the file at ``path``, with a 1-based ``record_no``."""
        ranges = files.join(self.ranges, "path").repartition(
            task_count_for_bytes(files.sparkSession, self.n_bytes)
        )
        base_schema = ranges.drop("byte_range").schema
        read = partial(_read_ranges, separator=self.separator, locate=self.locate)
        return (
            ranges.mapInArrow(
                read,
                StructType(
                    [
                        *base_schema,
                        *StructType.fromDDL("first_no bigint, records array<string>"),
                    ]
                ),
            )
            .select("*", posexplode_outer("records").alias("record_no", "record"))
            .withColumn("record_no", col("first_no") + col("record_no"))
            .where(col("record_no") > 0)
            .drop("first_no", "records")
        )


def index_csv(
    folder: FolderListing, separator: str = ",", encodings: Encodings = DEFAULT_ENCODING
) -> CsvIndex:
    """Scan a folder once and materialize each file's metadata and record byte ranges.

    Files may be uncompressed, compressed with gzip, bzip2, xz or Zstandard, or the only member of a zip or tar archive,
    with any name and LF or CRLF line endings. A file gets the first status that applies: ``skipped`` if the listing
    excludes it; ``damaged`` if it cannot be fully decompressed; ``bad_encoding`` if any byte is invalid in its declared
    encoding; ``empty`` if it has no header; otherwise ``loaded``. A record larger than ``MAX_RECORD_BYTES`` also marks
    the file as ``damaged``.
    """
    if len(separator.encode()) != 1 or separator in '"\r\n':
        raise ValueError(
            "The separator must be one ASCII character other than a quote or a line break."
        )
    spark = folder.files.sparkSession
    block_bytes = min(
        max(folder.n_bytes // (2 * folder.n_tasks), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    scratch_dir = qualify_path(spark, new_scratch_path(spark, "unpacked"))
    indexer = _CsvIndexer(
        separator, block_bytes, MAX_RECORD_BYTES, scratch_dir, folder.locate
    )
    last_block = when(
        col("passed_over").isNull(), floor(col("n_bytes") / block_bytes)
    ).otherwise(0)
    blocks = _with_encodings(folder.files, encodings).withColumn(
        "block", explode(sequence(lit(0), last_block))
    )
    block_scans = _map_rows(blocks.repartition(folder.n_tasks), indexer.survey, _SURVEY)
    sorted_scans = block_scans.repartition(folder.n_tasks, "path").sortWithinPartitions(
        "path", isnull("status"), "block"
    )
    byte_range = col("byte_range")
    entries, get_metrics = observe_metrics(
        _map_rows(sorted_scans, indexer.settle, _ENTRY),
        n_bytes=F.sum(byte_range["end"] - byte_range["start"]),
    )
    entries = materialize(entries)
    files = (
        entries.where(byte_range.isNull())
        .drop("byte_range")
        .withColumn("header", split_csv_fields("header", separator))
    )
    ranges = entries.where(byte_range.isNotNull()).select("path", "byte_range")
    return CsvIndex(
        files, ranges, get_metrics()["n_bytes"] or 0, separator, folder.locate
    )


def _with_encodings(files: DataFrame, encodings: Encodings) -> DataFrame:
    if isinstance(encodings, DataFrame):
        # Conflicting declarations are concatenated into an invalid encoding name, so the file gets reported.
        declared = encodings.groupBy("file_name").agg(
            array_join(sort_array(collect_set("encoding")), " or ")
        )
        files = files.join(
            declared.toDF("file_name", "encoding").where(col("encoding") != ""),
            "file_name",
            "left",
        )
        return files.fillna({"encoding": DEFAULT_ENCODING})
    by_pattern = {"*": encodings} if isinstance(encodings, str) else encodings
    cases = [
        when(col("file_name").rlike(rf"\A{translate(pattern)}"), name)
        for pattern, name in by_pattern.items()
    ]
    return files.withColumn("encoding", coalesce(*cases, lit(DEFAULT_ENCODING)))


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], columns: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as dicts. This is cheap because there is only one row per block."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_partition, columns)


def _open(path: str, locate: Locator) -> BinaryIO:
    fs, fs_path = locate(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 16)


@dataclass(frozen=True)
class _CsvIndexer:
    """The two executor-side indexing steps: scanning blocks and resolving their byte ranges."""

    separator: str
    block_bytes: int
    max_record_bytes: int
    copies: str
    locate: Locator

    def survey(self, blocks: Iterable[dict]) -> Iterator[dict]:
        """Scan each block and yield an error or two ``readings``: starting outside and inside a quoted field."""
        for block in blocks:
            try:
                if block["passed_over"]:
                    raise UnusableFileError(SKIPPED, block["passed_over"])
                with _open(block["path"], self.locate) as file:
                    block["compression"] = detect_compression(file, block["file_name"])
                    if not block["compression"] and is_splittable(block["encoding"]):
                        yield block | self._survey_block(
                            file, block["block"], block["encoding"]
                        )
                    elif block["block"] == 0:
                        chunks = iter_utf8_chunks(
                            file, block["compression"], block["encoding"]
                        )
                        yield from (block | scan for scan in self._survey_copy(chunks))
            except UnusableFileError as error:
                yield block | {"status": error.status, "reason": str(error)}

    def settle(self, block_scans: Iterable[dict]) -> Iterator[dict]:
        """Yield one index entry per file and per byte range. Input must be sorted by path, errors first, then block."""
        for path, blocks in groupby(block_scans, itemgetter("path")):
            file = next(blocks)
            if file["status"]:
                yield file | {"header": None}
                continue
            starts, counts, in_quotes = [], [], False
            for block in chain([file], blocks):
                scan = block["readings"][in_quotes]
                in_quotes = scan["is_left_open"]
                if scan["n_records"]:
                    starts.append(scan["start"])
                    counts.append(scan["n_records"])
            ends = [*starts[1:], block["end"]]
            if not starts:
                yield file | {"status": EMPTY, "reason": "there is no header"}
            elif (
                max(np.subtract(ends, starts))
                > self.max_record_bytes + self.block_bytes
            ):
                yield file | {
                    "status": DAMAGED,
                    "reason": str(self._overlong()),
                    "header": None,
                }
            else:
                yield file | {"status": LOADED, "n_records": sum(counts) - 1}
                source = (
                    (file["copy"], DEFAULT_ENCODING)
                    if file["copy"]
                    else (path, codec_name(file["encoding"]))
                )
                for span in zip(starts, ends, np.cumsum([0, *counts]).tolist(), counts):
                    yield {"path": path, "byte_range": (*source, *span)}

    def _survey_copy(self, chunks: Iterator[bytes]) -> Iterator[dict]:
        """Write and scan a scratch copy. Each task attempt has its own, so retries never overwrite an indexed copy."""
        copy_path = f"{self.copies}/{uuid.uuid4().hex}.csv"
        fs, fs_path = self.locate(copy_path)
        fs.create_dir(fs_path.rpartition("/")[0])
        with fs.open_output_stream(fs_path) as sink:
            n_bytes = sum(map(sink.write, chunks))
        with _open(copy_path, self.locate) as file:
            for number in range(n_bytes // self.block_bytes + 1):
                yield {"copy": copy_path} | self._survey_block(
                    file, number, DEFAULT_ENCODING
                )

    def _survey_block(self, file: BinaryIO, number: int, encoding: str) -> dict:
        """Scan the lines that start within the byte range of block ``number``."""
        if number:
            file.seek(number * self.block_bytes - 1)
            file.readline(self.block_bytes + 1)
        else:
            file.seek(0)
            file.seek(
                len(BOM_UTF8)
                * (
                    file.read(len(BOM_UTF8)) == BOM_UTF8
                    and codec_name(encoding) == "utf-8"
                )
            )
        start = file.tell()
        lines = file.read(max((number + 1) * self.block_bytes - start, 0))
        if lines and not lines.endswith(b"\n"):
            lines += file.readline(self.max_record_bytes)
            if not lines.endswith(b"\n") and file.read(1):
                raise self._overlong()
        decoded(lines, encoding, start)
        scans = [
            (
                start + int(starts[0]) if len(starts) else None,
                len(starts),
                ends_in_quotes,
            )
            for starts, _, ends_in_quotes in find_record_bounds(lines, self.separator)
        ]
        header = (
            None
            if number
            else self._first_record(file, start).decode(encoding, "replace")
        )
        return {
            "block": number,
            "end": start + len(lines),
            "readings": scans,
            "header": header,
        }

    def _first_record(self, file: BinaryIO, start: int) -> bytes:
        file.seek(start)
        lines, starts, ends = b"", [], []
        while (
            len(starts) < 2
            and len(lines) < 2 * self.max_record_bytes
            and (chunk := file.read(len(lines) + 4096))
        ):
            lines += chunk
            starts, ends, _ = find_record_bounds(lines, self.separator)[0]
        return lines[starts[0] : ends[0]] if len(starts) else b""

    def _overlong(self) -> UnusableFileError:
        return UnusableFileError(
            DAMAGED,
            f"has a record of over {self.max_record_bytes} bytes; a quote may be left open",
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], separator: str, locate: Locator
) -> Iterator[pa.RecordBatch]:
    """Read each byte range into a few rows, each with a ``records`` array numbered from ``first_no``."""
    for batch in batches:
        for row_index, byte_range in enumerate(batch["byte_range"].to_pylist()):
            path, codec, start, end, first_no, n_records = byte_range.values()
            fs, fs_path = locate(path)
            with fs.open_input_file(fs_path) as file:
                raw_bytes = file.read_at(end - start, start)
            text = raw_bytes if codec == "utf-8" else raw_bytes.decode(codec).encode()
            starts, ends, _ = find_record_bounds(text, separator)[0]
            if (len(raw_bytes), len(starts)) != (end - start, n_records):
                raise RuntimeError(f"{path} has changed since it was indexed.")
            # Even-indexed segments are records; odd-indexed ones are the line endings between them.
            offsets = pa.py_buffer(
                np.column_stack([starts, ends]).astype(np.int32).ravel()
            )
            segments = pa.StringArray.from_buffers(
                2 * n_records - 1, offsets, pa.py_buffer(text)
            )
            row_starts = np.flatnonzero(np.diff(starts // _BYTES_PER_ROW, prepend=-1))
            records = pa.ListArray.from_arrays(
                np.append(row_starts, n_records),
                segments.take(2 * np.arange(n_records)),
            )
            rows = batch.drop_columns("byte_range").take(
                np.full(len(row_starts), row_index)
            )
            yield rows.append_column(
                "first_no", pa.array(first_no + row_starts)
            ).append_column("records", records)
