"""List every file in an input folder, and open those files on the executors.

Spark's readers silently skip empty files and certain file names, cannot read an arbitrary byte range, and cannot
report a corrupt file and continue. Tasks therefore open the files directly through Arrow filesystems. If Spark can
access a folder but Arrow cannot, ``fetching`` first copies its files to a location that Arrow can read.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamis.filesystem import FileInfo, exists, list_files, qualify_path
from tamis.runtime import (
    new_scratch_path,
    register_pickle_by_value,
    task_count_for_bytes,
)
from tamis.sources.fetching import fetch_files

register_pickle_by_value(__name__)

# File load statuses.
LOADED = "loaded"
SKIPPED = "skipped"
EMPTY = "empty"
DAMAGED = "damaged"
BAD_ENCODING = "bad_encoding"

Locator = Callable[[str], tuple[FileSystem, str]]

_LOG = logging.getLogger(__name__)
_LISTING_SCHEMA = "path string, file_name string, n_bytes bigint, modified_at timestamp, passed_over string"
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPENING_BYTES = 1 << 18
_BATCH_BYTES = 4 << 20
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class UnusableFileError(ValueError):
    """Raised when a file cannot be loaded. ``status`` is one of the file load statuses above."""

    def __init__(self, status: str, reason: str) -> None:
        super().__init__(reason)
        self.status = status


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to its filesystem and the path within it, using credentials from the environment."""
    root, path_part = re.fullmatch(r"(?s)([^:/]+:(?://[^/]*)?)(.*)", path).groups()
    if root not in _filesystem_cache:
        _filesystem_cache[root] = FileSystem.from_uri(
            re.sub(r"\As3[an]:", "s3:", root) + "/"
        )
    fs, prefix = _filesystem_cache[root]
    return fs, prefix.rstrip("/") + path_part


def read_file(path: str, locator: Locator) -> bytes:
    """Read the entire contents of a file."""
    fs, fs_path = locator(path)
    with fs.open_input_file(fs_path) as file:
        return file.read()


@dataclass(frozen=True)
class FolderListing:
    """A listing whose ``files`` has one row per file: ``path``, relative ``file_name``, ``n_bytes``, ``modified_at``.

    ``passed_over`` holds the reason a file is skipped, and is null for the ``n_files`` files to be read.
    """

    files: DataFrame
    n_files: int
    n_bytes: int
    locate: Locator

    @property
    def n_tasks(self) -> int:
        """The number of tasks needed to read the files."""
        return task_count_for_bytes(
            self.files.sparkSession, self.n_bytes + self.n_files * _OPENING_BYTES
        )

    def read_each(
        self, df: DataFrame, parse: Callable[[bytes | None], tuple], added_ddl: str
    ) -> DataFrame:
        """Add the ``added_ddl`` columns by calling ``parse`` on the file contents at ``path`` (None if it is null)."""
        locator = self.locate
        fields = StructType.fromDDL(added_ddl)
        arrow_fields = to_arrow_schema(fields)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results, n_bytes = [], 0
                for n_read, path in enumerate(batch["path"].to_pylist(), 1):
                    results.append(parse(content := path and read_file(path, locator)))
                    n_bytes += len(content or b"")
                    if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                        chunk = batch.slice(n_read - len(results), len(results))
                        yield pa.record_batch(
                            [*chunk.columns, *zip(*results)],
                            pa.schema([*chunk.schema, *arrow_fields]),
                        )
                        results, n_bytes = [], 0

        return df.repartition(self.n_tasks).mapInArrow(
            read_partition, StructType([*df.schema, *fields])
        )


def list_folder(
    spark: SparkSession,
    path: str | FolderListing,
    pattern: str = "*",
    locator: Locator = locate,
) -> FolderListing:
    """List the file at ``path``, or all files under it recursively. An existing listing is returned unchanged.

    A file is skipped if its name does not match ``pattern`` (case-insensitive), or if it or a parent folder starts
    with ``_`` or ``.``, as metadata files do. Files that only Spark can open are first copied to the shared scratch
    directory, and keep their original paths and timestamps in the listing. Pass a ``locator`` to read them in place.
    """
    if isinstance(path, FolderListing):
        return path
    root = qualify_path(spark, path)
    needs_fetch = False
    try:
        files = _list_files(root, locator)
    except (OSError, pa.ArrowException) as error:
        if locator is not locate or not exists(spark, root):
            raise
        _LOG.warning(
            "Copying %s into the shared folder, since only Spark can open it: %s",
            root,
            error,
        )
        files, needs_fetch = list(list_files(spark, root)), True

    def to_listing_row(file: FileInfo) -> tuple:
        name = file.path[len(root) :].lstrip("/")
        reason = None
        if not name:
            name = root.rpartition("/")[2]
        elif re.search(r"(\A|/)[_.]", name):
            reason = "the name marks it as hidden"
        elif not fnmatchcase(name.lower(), pattern.lower()):
            reason = f"the name does not match {pattern}"
        return file.path, name, file.n_bytes, file.modified_at, reason

    files.sort()
    rows = list(map(to_listing_row, files))
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    included = [file for file, (*_, reason) in zip(files, rows) if reason is None]
    if needs_fetch:
        locator = partial(
            _locate_copy,
            root=root,
            copies=qualify_path(spark, new_scratch_path(spark, "fetched")),
        )
        fetch_files(spark, included, locator)
    listing = pa.table(list(zip(*rows)) or [[]] * len(schema), to_arrow_schema(schema))
    return FolderListing(
        spark.createDataFrame(listing, schema),
        len(included),
        sum(file.n_bytes for file in included),
        locator,
    )


def _list_files(root: str, locator: Locator) -> list[FileInfo]:
    fs, fs_path = locator(root)
    if (root_info := fs.get_file_info(fs_path)).is_file:
        return [FileInfo(root, root_info.size, root_info.mtime)]
    return [
        FileInfo(
            f"{root}/{entry.path[len(fs_path) :].lstrip('/')}", entry.size, entry.mtime
        )
        for entry in fs.get_file_info(FileSelector(fs_path, recursive=True))
        if entry.is_file
    ]


def _locate_copy(path: str, root: str, copies: str) -> tuple[FileSystem, str]:
    """Resolve ``path`` like ``locate``, but redirect files at or under ``root`` to the ``copies`` directory."""
    is_copied = f"{path}/".startswith(f"{root.rstrip('/')}/")
    return locate(
        f"{copies}/{hashlib.sha256(path.encode()).hexdigest()}" if is_copied else path
    )
