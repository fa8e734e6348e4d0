"""Versioned Parquet tables that stay readable during overwrites and upserts.

Each write goes to a new numbered directory and becomes visible only once Spark commits it, so an
interrupted write leaves the previous version active. A ``snapshot`` directory contains the full
table. A ``changes`` directory contains only upserted rows, so upsert cost scales with batch size.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.operators.skew import aggregate_within_partition_key
from earshot.session import create_small_df
from earshot.sources import files
from earshot.sources.sinks import write_overwrite

VERSION_DIR_PATTERN = re.compile(r"(\d{10})-(changes|snapshot)")
PARTITION_DIR_PATTERN = re.compile(r"part=(-?\d+)")


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table with non-null ``keys``.

    By default, an upserted row replaces the existing row with the same key. If ``combine`` maps
    each non-key column to an aggregate expression, the rows are aggregated instead, e.g. to sum
    counts. ``owner`` optionally names one of the keys as the partition key for that aggregation.

    After ``compact_every`` upserts, the changes are compacted into a new snapshot to bound read
    cost. Superseded directories are retained because readers may still be using them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Mapping[str, Column] | None = None
    compact_every: int = 16
    owner: str | None = None

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((version for version, _ in self._in_force()), default=-1)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        active_versions = self._in_force()
        if not active_versions:
            return create_small_df(self.spark, [], self.schema)
        base_df, *change_dfs = (self._read(*entry) for entry in active_versions)
        if not change_dfs:
            return base_df
        if self.combine:
            union_df = reduce(DataFrame.unionByName, change_dfs, base_df)
            agg_exprs = [expr.alias(name) for name, expr in self.combine.items()]
            if self.owner:
                return aggregate_within_partition_key(
                    union_df, self.owner, self.keys, *agg_exprs
                )
            return union_df.groupBy(*self.keys).agg(*agg_exprs)
        sequenced_dfs = (
            df.withColumn("_order", F.lit(order)) for order, df in enumerate(change_dfs)
        )
        changes_df = reduce(DataFrame.unionByName, sequenced_dfs)
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_order"))
        )
        latest_df = (
            changes_df.withColumn("_age", row_num)
            .filter(F.col("_age") == 1)
            .select(base_df.columns)
        )
        return latest_df.unionByName(
            base_df.join(changes_df, list(self.keys), "left_anti")
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. An already committed ``version`` is skipped."""
        self._commit(rows, version, "snapshot")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Update or insert one row per key. An already committed ``version`` is skipped."""
        self._commit(rows, version, "changes")
        if len(self._in_force()) > self.compact_every:
            self._compact()

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to expire."""
        active_versions = self._in_force()
        stale_versions = [
            entry
            for entry in self._listing()
            if active_versions and entry < active_versions[0]
        ]
        return [self._folder(*entry) for entry in stale_versions]

    def _commit(self, rows: DataFrame, version: int | None, kind: str) -> None:
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            self._write(rows, self._folder(version, kind))

    def _write(self, rows: DataFrame, version_dir: str) -> None:
        write_overwrite(rows, version_dir)

    def _compact(self) -> None:
        self._write(self.read(), self._folder(self.version(), "snapshot"))

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _read(self, version: int, kind: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(version, kind))

    def _listing(self) -> list[tuple[int, str]]:
        matches = map(
            VERSION_DIR_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [(int(match[1]), match[2]) for match in matches if match]

    def _in_force(self) -> list[tuple[int, str]]:
        """Return the latest committed snapshot and the committed changes after it, oldest first."""
        active_versions = []
        for version, kind in reversed(self._listing()):
            if files.is_committed(self.spark, self._folder(version, kind)):
                active_versions.append((version, kind))
                if kind == "snapshot":
                    break
        return active_versions[::-1]


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(VersionedTable):
    """A versioned table whose cost scales with the affected partitions rather than its total size.

    ``partition`` is an integer expression over the keys. Compaction rewrites only the changed
    partitions, and a JSON manifest next to the snapshot maps the others to older snapshots.
    If ``only`` is set, reads are pruned to those partitions.
    """

    partition: Column
    only: frozenset[int] | None = None

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        affected_partitions = frozenset(
            row[0] for row in rows.select(self.partition).distinct().collect()
        )
        return replace(self, only=affected_partitions).read()

    def superseded(self) -> list[str]:
        """Return the superseded directories that contain no partition still needed by new readers."""
        referenced_dirs = {
            name for entry in self._in_force() for name in self._homes(*entry).values()
        }
        return [
            path
            for path in super().superseded()
            if path.rpartition("/")[2] not in referenced_dirs
        ]

    def _homes(self, version: int, kind: str) -> dict[int, str]:
        """Map each partition of a version to the name of the directory that stores it."""
        version_dir = self._folder(version, kind)
        manifest = files.read_json(self.spark, f"{version_dir}.json") or {}
        matches = filter(
            None,
            map(
                PARTITION_DIR_PATTERN.fullmatch,
                files.list_names(self.spark, version_dir),
            ),
        )
        locations = manifest | {
            match[1]: version_dir.rpartition("/")[2] for match in matches
        }
        return {int(part): dir_name for part, dir_name in locations.items()}

    def _read(self, version: int, kind: str) -> DataFrame:
        locations = self._homes(version, kind)
        partitions = (
            locations.keys() if self.only is None else locations.keys() & self.only
        )
        paths = [
            f"{self.path}/{locations[part]}/part={part}" for part in sorted(partitions)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, version_dir: str) -> None:
        write_overwrite(
            rows.withColumn("part", self.partition).hint("rebalance", "part"),
            version_dir,
            ["part"],
        )

    def _compact(self) -> None:
        locations_by_kind = {"snapshot": {}, "changes": {}}
        for version, kind in self._in_force():
            locations_by_kind[kind] |= self._homes(version, kind)
        snapshot_dir = self._folder(self.version(), "snapshot")
        files.write_json(
            self.spark, f"{snapshot_dir}.json", locations_by_kind["snapshot"]
        )
        self._write(
            replace(self, only=frozenset(locations_by_kind["changes"])).read(),
            snapshot_dir,
        )
