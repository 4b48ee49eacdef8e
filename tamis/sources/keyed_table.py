"""A merge-on-read Parquet table that supports upserts from batch merges and streams.

Each merge commits only its own rows, as the next numbered change set partitioned by bucket, and reads deduplicate to
the latest row per key. Merges are therefore atomic and idempotent. Lookups read only the buckets containing their
keys, and a bucket is compacted into one folder once ``compact_every`` merges have touched it, so the cost of a merge
scales with the data it touches rather than with the table size.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tamis.filesystem import list_names, read_text_file, write_text_file
from tamis.functions.names import column, columns
from tamis.operators.ordering import get_latest_per_key
from tamis.sources.outputs import add_version, list_versions

_MANIFEST = "_manifest.json"
_MIN_BUCKETS = 32


@dataclass
class KeyedTable:
    """A table at ``path`` with one row per ``key``, seen as a snapshot at open time plus this instance's own writes.

    For each key, the row with the greatest ``recency`` is kept, with ties going to the last write. When ``recency`` is
    set, merge order therefore does not matter. Concurrent writers are not supported.

    Rows are bucketed by a hash of ``bucket_by``, which defaults to the first key column. ``n_buckets`` is fixed by the
    first merge, and by default scales with the cluster's parallelism.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    recency: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    n_buckets: int | None = None
    compact_every: int = 32

    def __post_init__(self) -> None:
        self.bucket_by = self.bucket_by or self.key[:1]
        self.n_buckets = self.n_buckets or max(
            self.spark.sparkContext.defaultParallelism, _MIN_BUCKETS
        )
        # The latest change set ID, and a map from each bucket to the change sets that hold its current rows.
        self.last_change, self._live = -1, {}
        for self.last_change, folder in list_versions(
            self.spark, f"{self.path}/changes"
        )[-1:]:
            manifest = json.loads(read_text_file(self.spark, f"{folder}/{_MANIFEST}"))
            self.n_buckets, self._live = manifest["n_buckets"], manifest["live"]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those that match a row of ``keys_df``.

        ``keys_df`` must have a subset of the key columns that includes ``bucket_by``, and contain no nulls.
        """
        buckets = (
            self._live.keys()
            if keys_df is None or not self._live
            else self._buckets_of(keys_df)
        )
        return (
            self._winners(buckets, keys_df)
            .filter("_exists")
            .select(*columns(self.schema.names))
        )

    def newer(self, df: DataFrame, one_per_key: bool = False) -> DataFrame:
        """Return the latest row per key if it is new or newer than the table's, with any existing row as ``stored``.

        ``df`` is evaluated up to three times. Set ``one_per_key`` if the caller caches only the latest row per key.
        """
        latest = df if one_per_key else get_latest_per_key(df, self.key, self.recency)
        stored = self.read(df.select(*columns(self.key))).select(
            *columns(self.key), struct("*").alias("stored")
        )
        joined = latest.join(stored, list(self.key), "left")
        stored_recency = struct(
            *(col("stored")[name].alias(name) for name in self.recency)
        )
        return joined.filter(
            col("stored").isNull() | (struct(*columns(self.recency)) > stored_recency)
        )

    def upsert(
        self,
        df: DataFrame,
        change_id: int | None = None,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert the rows of ``df`` and delete those of ``deletes_df``. Keys must be unique across both.

        The write is skipped if ``change_id`` has already been committed.
        """
        upserts = self._marked(df, exists=True)
        self._commit(
            (
                upserts
                if deletes_df is None
                else upserts.union(self._marked(deletes_df, exists=False))
            ),
            change_id,
        )

    def replace(
        self, keys_df: DataFrame, df: DataFrame, change_id: int | None = None
    ) -> None:
        """Overwrite the rows matching ``keys_df`` with ``df``. Only valid for tables without ``recency``.

        Only rows that differ from the stored ones are written.
        """
        combined = self._marked(df, exists=True).union(
            self._marked(self.read(keys_df), exists=False)
        )
        row = struct("_exists", struct(*columns(self.schema.names)).alias("values"))
        compared = combined.groupBy(*columns(self.key)).agg(
            F.max(row).alias("_new"), F.min(row).alias("_old")
        )
        is_changed = (col("_new._exists") == col("_old._exists")) | (
            col("_new.values") != col("_old.values")
        )
        self._commit(
            compared.filter(is_changed).select("_new.values.*", "_new._exists"),
            change_id,
        )

    def _marked(self, df: DataFrame, exists: bool) -> DataFrame:
        typed_cols = [column(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*typed_cols, lit(exists).alias("_exists"))

    def _bucket(self) -> Column:
        typed_cols = [
            column(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return pmod(xxhash64(*typed_cols), self.n_buckets)

    def _buckets_of(self, df: DataFrame) -> set[str]:
        return {
            f"bucket={bucket_id}"
            for (bucket_id,) in df.select(self._bucket()).distinct().collect()
        }

    def _winners(
        self, buckets: Collection[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL("_exists boolean, _change bigint")]
        )
        live_versions = {bucket: self._live.get(bucket, []) for bucket in buckets}
        folders = [
            f"{self.path}/changes/{version}/{bucket}"
            for bucket in live_versions
            for version in live_versions[bucket]
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(*folders)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        needs_dedup = any(len(versions) > 1 for versions in live_versions.values())
        return (
            get_latest_per_key(df, self.key, [*self.recency, "_change"])
            if needs_dedup
            else df
        )

    def _commit(self, df: DataFrame, change_id: int | None) -> None:
        change_id = self.last_change + 1 if change_id is None else change_id
        if change_id <= self.last_change:
            return
        df = df.withColumn("_change", lit(change_id).cast("bigint"))
        to_compact = {
            bucket
            for bucket, versions in self._live.items()
            if len(versions) >= self.compact_every
        }
        if to_compact:
            compacted = get_latest_per_key(
                df.unionByName(self._winners(to_compact)),
                self.key,
                [*self.recency, "_change"],
            )
            df = compacted.filter(
                col("_exists")
                | ~concat(lit("bucket="), self._bucket()).isin(*to_compact)
            )
        live_versions = {
            bucket: list(versions)
            for bucket, versions in self._live.items()
            if bucket not in to_compact
        }

        def write_change_set(folder: str) -> None:
            bucketed = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed.write.parquet(folder, partitionBy="bucket")
            for bucket in (
                name
                for name in list_names(self.spark, folder)
                if name.startswith("bucket=")
            ):
                live_versions.setdefault(bucket, []).append(folder.rpartition("/")[2])
            write_text_file(
                self.spark,
                f"{folder}/{_MANIFEST}",
                json.dumps({"n_buckets": self.n_buckets, "live": live_versions}),
            )

        add_version(self.spark, f"{self.path}/changes", write_change_set, change_id)
        self.last_change, self._live = change_id, live_versions
