"""Upserts and deletes on plain Parquet, which has no ``MERGE``."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import BooleanType, StructType

from cartcast import storage
from cartcast.functions.levels import token_sql
from cartcast.operators import joins
from cartcast.operators.cleaning import keep_last
from cartcast.schemas import BIGINT, build_schema, require_schema
from cartcast.sources.tables import rebalance_for_write, empty_table, read_table


@dataclass(frozen=True)
class _ActiveFolders:
    """Manifest of active directories: ``snapshots`` mapped to their active partitions, and pending ``changes``."""

    version: int = 0
    snapshots: dict[str, list[str]] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)

    @property
    def folders(self) -> list[str]:
        return [*self.snapshots, *self.changes]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Keys must not be null.

    A merge writes only the changed rows, which are applied to the snapshot at read time. After ``max_pending`` merges
    they are compacted into the snapshot, rewriting only the affected partitions.

    Every write goes to a new directory and is committed through a manifest, so no directory listing is needed.
    Commits alternate between two manifest files, and readers use the latest valid one. A job can therefore be
    interrupted at any point without exposing a partial merge.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: str | None = None
    max_pending: int = 32
    _own: storage.ManagedFolders = field(
        default_factory=storage.ManagedFolders, init=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._live().version > 0

    def read(self) -> DataFrame:
        """Read the current table version. Later writes don't affect the returned DataFrame."""
        manifest = self._live()
        return (
            self._overlaid(self._snapshot(manifest), manifest)
            if manifest.changes
            else self._snapshot(manifest)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        manifest = self._live()
        df = require_schema(df, self.schema, self.path)
        output_df = (
            rebalance_for_write(df, self.partition_by) if self.partition_by else df
        )
        self._commit(manifest, self._write_snapshot(output_df, manifest), [])

    def merge(self, df: DataFrame, delete_where: str = "false") -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_where`` delete their key."""
        manifest = self._live()
        meta_cols = {
            "_version": lit(manifest.version).cast(BIGINT),
            "_deleted": expr(f"({delete_where}) IS TRUE"),
        }
        changes = require_schema(df, self.schema, self.path).withColumns(meta_cols)
        name = self._new_folder(manifest, "changes")
        changes.write.parquet(f"{self.path}/{name}", mode="append")
        self._commit(manifest, manifest.snapshots, [*manifest.changes, name])
        if len(manifest.changes) >= self.max_pending:
            self.compact()

    def compact(self) -> None:
        """Compact pending changes into the snapshot, so that each row is stored in the correct partition."""
        manifest = self._live()
        if not manifest.changes:
            return
        if self.partition_by:
            self._commit(manifest, self._rewrite_touched(manifest), [])
        else:
            self._commit(
                manifest,
                self._write_snapshot(
                    self._overlaid(self._snapshot(manifest), manifest), manifest
                ),
                [],
            )

    def live_folders(self) -> list[str]:
        """Return the current version's directories. A retention job may delete all other numbered directories."""
        return [f"{self.path}/{name}" for name in self._live().folders]

    def retire(self) -> None:
        """Delete superseded directories written by this instance. This may invalidate previously read DataFrames."""
        self._own.remove_released()

    def _live(self) -> _ActiveFolders:
        manifests = [_ActiveFolders()]
        for manifest_path in map(self._note, (0, 1)):
            if storage.exists(self.spark, manifest_path):
                with suppress(json.JSONDecodeError):
                    manifests.append(
                        _ActiveFolders(
                            **json.loads(storage.read_note(self.spark, manifest_path))
                        )
                    )
        return max(manifests, key=lambda manifest: manifest.version)

    def _commit(
        self, base: _ActiveFolders, snapshots: dict[str, list[str]], changes: list[str]
    ) -> None:
        updated = _ActiveFolders(
            base.version + 1,
            {name: parts for name, parts in snapshots.items() if parts},
            changes,
        )
        storage.write_note(
            self.spark, self._note(updated.version), json.dumps(asdict(updated))
        )
        self._own.release(set(base.folders) - set(updated.folders))

    def _note(self, version: int) -> str:
        return f"{self.path}/_live-{version % 2}.json"

    def _new_folder(self, manifest: _ActiveFolders, kind: str) -> str:
        return self._own.create(
            self.spark, self.path, f"{manifest.version + 1:010d}-{kind}"
        )

    def _write_snapshot(
        self, df: DataFrame, manifest: _ActiveFolders
    ) -> dict[str, list[str]]:
        name = self._new_folder(manifest, "snapshot")
        snapshot_dir = f"{self.path}/{name}"
        if not self.partition_by:
            df.write.parquet(snapshot_dir, mode="append")
            return {name: ["all"]}
        df.write.parquet(snapshot_dir, mode="append", partitionBy=self.partition_by)
        return {
            name: self._partitions(read_table(self.spark, snapshot_dir, self.schema))
        }

    def _rewrite_touched(self, manifest: _ActiveFolders) -> dict[str, list[str]]:
        """Rewrite the partitions affected by pending changes and return the updated snapshot mapping.

        Stale rows are found with a key-only join. Partitions are then processed in groups whose stale keys fit the
        broadcast limit, so unchanged rows are copied without a shuffle, unless a single partition exceeds the limit.
        """
        key = list(self.key)
        snapshot = self._snapshot(manifest)
        snapshot_keys = snapshot.select(*dict.fromkeys([*key, self.partition_by]))
        stale_keys = storage.stage_to_parquet(
            snapshot_keys.join(self._changes(manifest).select(*key), key, "left_semi"),
            "leaving",
        )
        upserts = storage.stage_to_parquet(self._latest(manifest), "entering")
        sizes = dict.fromkeys(self._partitions(upserts), 0)
        sizes |= (
            stale_keys.groupBy(self._partition())
            .agg(F.sum(joins.estimate_row_bytes(stale_keys.select(*key))))
            .collect()
        )

        snapshots = {
            name: sorted(set(partitions) - set(sizes))
            for name, partitions in manifest.snapshots.items()
        }
        for group, size in _group_partitions_by_size(sizes, joins.MAX_BROADCAST_BYTES):
            in_group = self._partition().isin(group)
            keys_to_remove = stale_keys.filter(in_group).select(*key)
            keys_to_remove = (
                broadcast(keys_to_remove)
                if size <= joins.MAX_BROADCAST_BYTES
                else keys_to_remove
            )
            unchanged = snapshot.filter(in_group).join(keys_to_remove, key, "left_anti")
            group_upserts = rebalance_for_write(
                upserts.filter(in_group), self.partition_by
            )
            snapshots |= self._write_snapshot(
                group_upserts.unionByName(unchanged), manifest
            )
        return snapshots

    def _snapshot(self, manifest: _ActiveFolders) -> DataFrame:
        dfs = []
        for name, partitions in manifest.snapshots.items():
            df = read_table(self.spark, f"{self.path}/{name}", self.schema)
            dfs.append(
                df.filter(self._partition().isin(partitions))
                if self.partition_by
                else df
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_table(self.spark, self.schema)
        )

    def _changes(self, manifest: _ActiveFolders) -> DataFrame:
        changes_schema = build_schema(
            self.schema, _version=BIGINT, _deleted=BooleanType()
        )
        return self.spark.read.schema(changes_schema).parquet(
            *[f"{self.path}/{name}" for name in manifest.changes]
        )

    def _latest(self, manifest: _ActiveFolders) -> DataFrame:
        changes = self._changes(manifest)
        latest = (
            changes
            if len(manifest.changes) == 1
            else keep_last(changes, self.key, "_version")
        )
        return latest.filter("NOT _deleted").select(*self.schema.names)

    def _overlaid(self, snapshot: DataFrame, manifest: _ActiveFolders) -> DataFrame:
        unchanged = snapshot.join(
            self._changes(manifest).select(*self.key), list(self.key), "left_anti"
        )
        return self._latest(manifest).unionByName(unchanged)

    def _partition(self) -> Column:
        return expr(token_sql(self.partition_by))

    def _partitions(self, df: DataFrame) -> list[str]:
        return sorted(
            token for (token,) in df.select(self._partition()).distinct().collect()
        )


def _group_partitions_by_size(
    sizes: Mapping[str, int], limit: int
) -> Iterator[tuple[list[str], int]]:
    """Yield groups of consecutive partitions and their total size. Only a one-partition group may exceed ``limit``."""
    group, total = [], 0
    for partition, size in sorted(sizes.items()):
        if group and total + size > limit:
            yield group, total
            group, total = [], 0
        group.append(partition)
        total += size
    if group:
        yield group, total
