"""Merge-on-read Parquet tables that incremental and streaming jobs can update safely.

Each update is written to a new folder, then committed by writing a versioned index that lists the
table's folders, so an interrupted job leaves the last committed snapshot intact. Write cost scales
with the update because existing data is not rewritten: changed rows are appended, and reads select
the latest version of each key. Only one job may write to a table at a time.
"""

import math
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, floor, lit, max_by
from pyspark.sql.types import StructType

from roadflow.functions.clock import epoch_day
from roadflow.repeats import resolve_repeats
from roadflow.settings import PERIOD_DAYS
from roadflow.sources import storage
from roadflow.sources.storage import child

PERIOD = "period"
ALL_DAYS = range(-(2**31), 2**31)

# Per-row metadata columns. Parquet predicate pushdown works on epoch days but not on TIMESTAMP_NTZ.
DAY, VERSION, GONE = "_day", "_version", "_gone"
BOOKKEEPING = f"{DAY} int, {VERSION} long, {GONE} boolean"

# Compact once a partition has this many similarly sized folders. This limits write amplification.
FOLDERS_PER_MERGE = 8
# Retain superseded folders and indexes for this many updates, since active readers may still be
# using them.
GRACE_UPDATES = 16


class _Folder(NamedTuple):
    name: str
    period: int
    size: int


@dataclass(frozen=True)
class Scope:
    """The epoch days (in ascending order) and key ranges that a batch can affect."""

    days: Sequence[int]
    ranges: Mapping[str, tuple]

    @classmethod
    def of(cls, df: DataFrame, time: str, key: str) -> Self:
        """Compute a DataFrame's days and key range. Distinct days are few enough to collect."""
        days, *bounds = df.agg(
            collect_set(epoch_day(col(time))), F.min(key), F.max(key)
        ).first()
        return cls(sorted(days), {key: tuple(bounds)})

    def __bool__(self) -> bool:
        return bool(self.days)

    def meets(self, start_day: int, end_day: int) -> bool:
        """Return whether any day in the scope falls within ``[start_day, end_day)``."""
        return bisect_left(self.days, start_day) < bisect_left(self.days, end_day)

    def has_day(self) -> Column:
        """Build a predicate matching stored rows whose day is in the scope."""
        in_range = col(DAY).between(self.days[0], self.days[-1])
        if self.days[-1] - self.days[0] < len(self.days):
            return in_range
        return in_range & expr(f"{DAY} IN {tuple(self.days)}")


def _index_name(version: int) -> str:
    return f"{version:010d}.json"


class StoredTable:
    """A table with optional time partitioning and an optional primary key, ``keys``.

    Within a partition, files are sorted by day and then by the keys or the first column, so scoped
    reads can skip most Parquet pages. All versions of a key must fall on the same day. The number
    of days per partition is fixed by the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time_column: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.time_column = time_column
        self.keys = list(keys)
        # Paths written by this instance, mapped to the last version that referenced them.
        self._own_paths: dict[str, int] = {}
        self._has_committed = False
        self._indexes = child(folder, "index")
        self._version = 0
        self.period_days = self._index().get("period_days", PERIOD_DAYS.of(spark))

    def read(
        self, scope: Scope | None = None, seldom_replaced: bool = False
    ) -> DataFrame:
        """Read the latest committed snapshot, optionally filtered to a scope.

        Set ``seldom_replaced`` if most keys have a single version, to avoid shuffling those rows.
        """
        versions = self._scan(self._folders(scope), scope)
        if seldom_replaced and self.keys:
            latest_df = resolve_repeats(versions, self.keys, self._latest)
        else:
            latest_df = self._latest(versions)
        return latest_df.filter(~col(GONE)).select(*self.schema.names)

    def history(self, scope: Scope) -> DataFrame:
        """Read the rows in a scope, including any earlier versions that are still stored."""
        return self._scan(self._folders(scope), scope).select(*self.schema.names)

    def paths(self) -> list[str]:
        """Return the active data folders, excluding superseded and uncommitted ones."""
        return [child(self.folder, folder.name) for folder in self._folders()]

    def append(self, df: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Append rows, upserting if the table has keys, and write tombstones for ``withdrawn``."""
        changes = self._stamped(df)
        if withdrawn is not None:
            changes = changes.union(self._stamped(withdrawn, gone=True))
        if new_folders := self._write(changes):
            self._commit(self._folders() + new_folders)
            self._compact()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._commit(self._write(self._stamped(df)))

    def _stamped(self, df: DataFrame, gone: bool = False) -> DataFrame:
        self._index()
        day = epoch_day(col(self.time_column)) if self.time_column else lit(None)
        metadata = coalesce(day, lit(0)), lit(self._version + 1).cast("long"), lit(gone)
        return df.select(*self.schema.names, *metadata).toDF(
            *self.schema.names, DAY, VERSION, GONE
        )

    def _scan(
        self, folders: Sequence[_Folder], scope: Scope | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, *StructType.fromDDL(BOOKKEEPING)])
        if not folders:
            return storage.create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *[child(self.folder, f.name) for f in folders]
        )
        if scope is None:
            return df
        for key in scope.ranges.keys() & set(self.schema.names):
            df = df.filter(col(key).between(*scope.ranges[key]))
        return df.filter(scope.has_day()) if self.time_column else df

    def _latest(self, versions: DataFrame) -> DataFrame:
        if not self.keys:
            return versions
        latest_values = [
            max_by(c, VERSION).alias(c) for c in versions.columns if c not in self.keys
        ]
        return versions.groupBy(*self.keys).agg(*latest_values)

    def _write(self, df: DataFrame) -> list[_Folder]:
        """Write rows to new, uncommitted folders, one per time partition."""
        update_name = f"update-{uuid.uuid4().hex}"
        update_path = child(self.folder, update_name)
        sort_columns = [PERIOD, DAY, *(self.keys or self.schema.names[:1])]
        # Rebalance to avoid small files and to split partitions that are too large for one task.
        partitioned_df = df.withColumn(PERIOD, floor(col(DAY) / self.period_days)).hint(
            "rebalance", PERIOD
        )
        partitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            PERIOD
        ).parquet(update_path)
        names = [
            child(update_name, name)
            for name in storage.list_names(self.spark, update_path)
        ]
        if names:
            self._own_paths[update_name] = self._version + 1
        else:
            storage.delete_owned_path(self.spark, update_path)
        sizes = (
            storage.get_size_bytes(self.spark, child(self.folder, name))
            for name in names
        )
        return [
            _Folder(name, int(name.rpartition("=")[2]), size)
            for name, size in zip(names, sizes)
        ]

    def _compact(self) -> None:
        """Run size-tiered compaction, dropping superseded row versions in the merged folders."""
        folders = self._folders()
        tiers = defaultdict(list)
        for folder in folders:
            tiers[folder.period, int(math.log(folder.size, FOLDERS_PER_MERGE))].append(
                folder
            )
        to_compact = [
            folder
            for tier in tiers.values()
            if len(tier) >= FOLDERS_PER_MERGE
            for folder in tier
        ]
        if to_compact:
            compacted = self._write(self._latest(self._scan(to_compact)))
            self._commit(
                [folder for folder in folders if folder not in to_compact] + compacted
            )

    def _commit(self, folders: Sequence[_Folder]) -> None:
        """Write the next index version and delete this instance's paths that are past retention.

        Files written by previous runs are never deleted.
        """
        name = _index_name(self._version + 1)
        index = {"period_days": self.period_days, "folders": folders}
        storage.write_document(self.spark, self._indexes, name, index)
        self._version += 1
        # Retain each run's first index so readers on the previous version can detect the change.
        if self._has_committed:
            self._own_paths[child("index", name)] = self._version
        self._has_committed = True
        active_paths = {folder.name.partition("/")[0] for folder in folders}
        for path, last_used_version in list(self._own_paths.items()):
            if path in active_paths:
                self._own_paths[path] = self._version
            elif self._version - last_used_version > GRACE_UPDATES:
                storage.delete_owned_path(self.spark, child(self.folder, path))
                del self._own_paths[path]

    def _has_index(self, version: int) -> bool:
        return storage.exists(self.spark, child(self._indexes, _index_name(version)))

    def _index(self) -> dict:
        """Read the latest index, refreshing the cached version number if it is stale."""
        if not self._has_index(self._version) or self._has_index(self._version + 1):
            names = storage.list_names(self.spark, self._indexes)
            self._version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        return storage.read_document(
            self.spark, self._indexes, _index_name(self._version), {}
        )

    def _folders(self, scope: Scope | None = None) -> list[_Folder]:
        folders = [_Folder(*entry) for entry in self._index().get("folders", [])]
        if scope is None or not self.time_column:
            return folders
        days = self.period_days
        return [
            f for f in folders if scope.meets(f.period * days, (f.period + 1) * days)
        ]


class Rollup(StoredTable):
    """A materialized aggregate of another table, refreshed by recomputing only affected groups.

    ``groups`` maps column names to grouping expressions. If one of them is the
    ``time_column``, each group must fall within a single calendar day.
    """

    def __init__(
        self,
        source: StoredTable,
        folder: str,
        groups: Mapping[str, Column],
        measures: Sequence[Column],
        time_column: str | None = None,
    ):
        self.source = source
        self.groups = dict(groups)
        self.measures = measures
        empty_df = storage.create_empty_df(source.spark, source.schema).withColumns(
            self.groups
        )
        schema = empty_df.groupBy(*groups).agg(*measures).schema
        super().__init__(source.spark, folder, schema, time_column, list(groups))

    def refresh(self, changed_df: DataFrame, scope: Scope) -> None:
        """Recompute the groups in scope affected by ``changed_df`` and upsert those that differ."""
        if not scope:
            return
        affected_keys = changed_df.withColumns(self.groups).select(*self.keys)
        # Recomputing a group requires all of its rows, so filter the scan on grouping keys only.
        ranges = {
            key: bounds for key, bounds in scope.ranges.items() if key in self.keys
        }
        scope = Scope(scope.days if self.time_column else ALL_DAYS, ranges)
        source_df = (
            self.source.read(scope)
            .withColumns(self.groups)
            .join(affected_keys, self.keys, "semi")
        )
        self.append(
            source_df.groupBy(*self.keys).agg(*self.measures).subtract(self.read(scope))
        )
