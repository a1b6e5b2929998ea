"""A Parquet table that supports atomic upserts by key.

Overwriting partitions in place would need a partition per key, or else rewrite whole seasons for one
changed sheet, and a failure during the overwrite would lose rows. Instead each change is stored as a new
version, and readers resolve each key to the latest version that contains it (merge-on-read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.operators.conform import conform_to_schema, union_with_label
from lapledger.operators.joins import lookup
from lapledger.runtime import materialize
from lapledger.sources.filesystem import get_size_bytes
from lapledger.sources.output import OutputFolder, rebalance_partitions
from lapledger.sources.tables import create_inline_table
from lapledger.sources.versions import Version, Versions

# A version holds the whole table, all changes since the last snapshot, or a single change.
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGE = "change"


class KeyedTable:
    """A versioned table with upserts by key. Concurrent writers are not supported.

    To keep reads fast, changes are compacted once there are more than ``max_changes``. The whole table
    is rewritten only when their total size exceeds the snapshot's. Nothing is ever deleted; versions older
    than the latest snapshot can safely be expired.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        key: Sequence[str],
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        max_changes: int = 16,
    ) -> None:
        self.key = key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = output.spark
        self._versions = Versions(output.spark, output.path_of(name))
        self._split_by = partition_by
        self._max_changes = max_changes

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        version_dfs = [self._read(version) for version in self._live_versions()]
        return (
            self._newest(version_dfs)
            if version_dfs
            else create_inline_table(self._spark, [], self.schema)
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically insert or replace all rows for every key in ``df``.

        A stream passes its batch id as ``version``, so that a replay of its last batch is skipped.
        """
        live_versions = self._live_versions()
        latest_version = live_versions[-1].number if live_versions else -1
        if version == latest_version:
            return
        if version is not None and version < latest_version:
            raise ValueError(
                f"Version {version} is behind the stored version {latest_version}; was a stream's checkpoint lost?"
            )
        label, versions_to_compact = self._next_version(live_versions)
        merged_df = self._newest(
            [*map(self._read, versions_to_compact), conform_to_schema(df, self.schema)]
        )
        self._write(
            merged_df, latest_version + 1 if version is None else version, label
        )

    def synchronize(self, df: DataFrame) -> None:
        """Make the table match ``df``, writing only the changed keys and skipping the write if there are none.

        Keys are compared by row count and sum of row hashes. Only a deleted key forces a full rewrite.
        """
        live_versions = self._live_versions()
        if not live_versions:
            self.upsert(df)
            return
        df = materialize(conform_to_schema(df, self.schema))
        sign = F.col("_sign")
        row_hash = F.xxhash64(F.to_json(F.struct(*self.schema.names))).cast(
            "decimal(20)"
        )
        has_changed = (F.sum(sign) != 0) | (F.sum(sign * row_hash) != 0)
        grouped = union_with_label("_sign", {1: df, -1: self.read()}).groupBy(*self.key)
        changed_keys = materialize(
            grouped.agg(
                has_changed.alias("_differs"), (F.max(sign) < 0).alias("_lost")
            ).filter("_differs")
        )
        if not changed_keys.filter("_lost").isEmpty():
            self._write(df, live_versions[-1].number + 1, _SNAPSHOT)
        elif not changed_keys.isEmpty():
            self.upsert(
                lookup(
                    df,
                    changed_keys.select(*self.key),
                    self.key,
                    "left_semi",
                    match_nulls=True,
                )
            )

    def _write(self, df: DataFrame, version_number: int, label: str) -> None:
        with self._versions.writing(version_number, label) as path:
            rebalance_partitions(df, self._split_by).write.partitionBy(
                *self._split_by
            ).parquet(path)

    def _next_version(self, live_versions: list[Version]) -> tuple[str, list[Version]]:
        """The kind of version to write next, and the stored versions whose rows it takes in."""
        if not live_versions:
            return _SNAPSHOT, []
        if len(live_versions) <= self._max_changes:
            return _CHANGE, []
        snapshot_size, *change_sizes = (
            get_size_bytes(self._spark, version.path) for version in live_versions
        )
        return (
            (_SNAPSHOT, live_versions)
            if sum(change_sizes) > snapshot_size
            else (_MERGED, live_versions[1:])
        )

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and the changes that are still needed, oldest first."""
        live_versions = []
        for version in self._versions.since_last(_SNAPSHOT):
            retained_versions = {
                _SNAPSHOT: [],
                _MERGED: live_versions[:1],
                _CHANGE: live_versions,
            }[version.label]
            live_versions = [*retained_versions, version]
        return live_versions

    def _read(self, version: Version) -> DataFrame:
        return (
            self._spark.read.schema(self.schema)
            .parquet(version.path)
            .select(*self.schema.names)
        )

    def _newest(self, version_dfs: list[DataFrame]) -> DataFrame:
        if len(version_dfs) == 1:
            return version_dfs[0]
        union_df = union_with_label("_layer", dict(enumerate(version_dfs)))
        changed_keys = (
            union_df.filter("_layer > 0")
            .groupBy(*self.key)
            .agg(F.max("_layer").alias("_newest"))
        )
        is_latest = F.col("_layer") == F.coalesce("_newest", F.lit(0))
        return (
            lookup(union_df, changed_keys, self.key, match_nulls=True)
            .filter(is_latest)
            .select(*self.schema.names)
        )
