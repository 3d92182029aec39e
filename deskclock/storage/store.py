"""Incrementally updated Parquet tables with atomic multi-table commits.

Spark can overwrite partitions of plain Parquet, but not atomically, not while reading them and
not together with a progress checkpoint. Each batch therefore only adds directories, then commits
a small manifest listing the active ones. Readers use the latest manifest, so a job that fails
before committing has no visible effect. Obsolete directories are not deleted.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.errors import ConcurrentCommitError
from deskclock.operators.keys import join_null_safe, union_all
from deskclock.operators.semijoin import semi_join
from deskclock.schema import column_names
from deskclock.storage.files import FileSystem, escape_glob, join
from deskclock.storage.scratch import scratch_path

# IDs are sequential, so these limit partition size while the partition count grows with the data.
ACCOUNTS_PER_RANGE = 64
IDS_PER_RANGE = 1 << 18
# A partition is compacted when its segment count exceeds this threshold.
MAX_SEGMENTS = 24


@dataclass(frozen=True)
class Table:
    """Definition of a table in a :class:`TableStore`."""

    name: str
    layout: str
    partition: str
    """SQL expression that computes a row's partition value."""
    key: Sequence[str] = ()
    """Upsert key columns. They must determine the partition."""


def partition_by_id_range(id_column: str) -> str:
    """Return SQL that partitions by account and ID range, so recent writes touch few partitions."""
    partition_exprs = [
        "instance",
        f"account_id div {ACCOUNTS_PER_RANGE}",
        f"{id_column} div {IDS_PER_RANGE}",
    ]
    return f"array_join(array({', '.join(f'string({expr})' for expr in partition_exprs)}), '_', 'null')"


def partition_by_date(timestamp_column: str) -> str:
    """Return SQL that partitions by date, with a separate partition for null dates."""
    return f"coalesce(string(date({timestamp_column})), 'undated')"


def partition_by_month(timestamp_column: str) -> str:
    """Return SQL that partitions by month, with a separate partition for null dates."""
    return f"coalesce(string(trunc(date({timestamp_column}), 'month')), 'undated')"


class TableStore:
    """The tables under ``root`` as of the latest commit, plus this instance's subsequent writes.

    Only one writer is supported at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._files = FileSystem(spark, self.root)
        manifest_names = [
            name for name in self._names("manifests") if name.endswith(".json")
        ]
        if manifest_names:
            latest_manifest_path = join(self.root, "manifests", manifest_names[-1])
            self._manifest = json.loads(self._files.read_text(latest_manifest_path))
        else:
            self._manifest = {"version": 0, "progress": {}, "tables": {}}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "TableStore":
        """Open the store at ``root``, or create one in scratch space if no root is given."""
        return cls(spark, root or scratch_path(spark, "store"))

    @property
    def progress(self) -> dict:
        """Job checkpoint metadata, such as applied batches. Committed with the tables."""
        return self._manifest["progress"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back on failure."""
        previous_manifest = copy.deepcopy(self._manifest)
        try:
            self._manifest["version"] += 1
            yield
            self._publish()
        except BaseException:
            self._manifest = previous_manifest
            raise

    def snapshot(self) -> "TableStore":
        """Return a point-in-time view of the tables that is unaffected by later writes."""
        store_copy = copy.copy(self)
        store_copy._manifest = copy.deepcopy(self._manifest)
        return store_copy

    def segments(self, table: Table) -> dict[str, list[str]]:
        """Return each partition's active segment paths, oldest first and relative to the root."""
        return self._manifest["tables"].setdefault(table.name, {})

    def is_empty(self, table: Table) -> bool:
        """Check whether the table has no data files."""
        return not self.segments(table)

    def partitions_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` under the table's partitioning."""
        return [
            row[0] for row in df.select(self._partition(table)).distinct().collect()
        ]

    def read(
        self,
        table: Table,
        partitions: Iterable[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table or selected partitions. Later writes do not affect the result.

        If ``matching`` is given, the result is semi-joined with it on all of its columns. For a
        keyed table, those columns must be a subset of the key.
        """

        def scan(folders: list[str]) -> DataFrame:
            df = self._scan(table, folders)
            return semi_join(df, matching) if folders and matching is not None else df

        segments = self.segments(table)
        selected_segments = [
            segments.get(name, [])
            for name in (segments if partitions is None else partitions)
        ]
        if not table.key:
            return self._live(
                scan([folder for folders in selected_segments for folder in folders])
            )

        df = scan([folder for folders in selected_segments for folder in folders[:1]])
        if delta_folders := [
            folder for folders in selected_segments for folder in folders[1:]
        ]:
            upserts_df = scan(delta_folders)
            df = self._not_superseded(table, df.union(upserts_df), upserts_df)
        return self._live(df)

    def lookup(self, table: Table, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``df`` on the join keys ``on``.

        The scan is pruned to the partitions present in ``df``.
        """
        partitions = [] if self.is_empty(table) else self.partitions_of(table, df)
        return self.read(table, partitions, matching=df.select(*on))

    def load(self, table: Table, df: DataFrame) -> DataFrame:
        """Bulk load an empty table without a shuffle and return the written rows.

        Each task writes one file per table partition it encounters, so the input should already
        be clustered by partition.
        """
        return self._add(table, df, gather=False)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append to an unkeyed table and return the written rows."""
        return self._add(table, df)

    def upsert(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching keys, and return the written rows.

        Existing rows for keys in ``replacing`` are deleted even if ``df`` has no rows for them.
        Only the delta is written, regardless of table size. Each table supports one upsert per
        transaction.
        """
        if replacing is not None and not self.is_empty(table):
            tombstones_df = replacing.select(*table.key, F.lit(True).alias("_removed"))
            df = union_all([df, tombstones_df])
        return self._add(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[str]
    ) -> DataFrame:
        """Truncate the given partitions, write ``df`` and return the written rows."""
        for name in list(partitions):
            self.segments(table).pop(name, None)
        return self._add(table, df)

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the written rows."""
        return self.replace_partitions(table, df, self.segments(table))

    def compact(self, table: Table, partitions: Sequence[str]) -> None:
        """Merge each partition's delta segments into one, dropping superseded rows.

        The base (first) segment is also rewritten only if the deltas total at least its size.
        """
        segments = self.segments(table)
        folders_to_merge = []
        fully_compacted_partitions = []
        for name in partitions:
            base_size, *delta_sizes = (
                self._files.size(join(self.root, folder)) for folder in segments[name]
            )
            retained_count = int(base_size > sum(delta_sizes))
            fully_compacted_partitions += [] if retained_count else [name]
            folders_to_merge += segments[name][retained_count:]
            segments[name] = segments[name][:retained_count]
        df = self._scan(table, folders_to_merge)
        if table.key:
            is_obsolete_tombstone = F.isnotnull("_removed") & self._partition(
                table
            ).isin(fully_compacted_partitions)
            df = self._not_superseded(table, df, df).where(~is_obsolete_tombstone)
        self._write(table, df)

    def unused_folders(self, table: Table) -> list[str]:
        """Return the table's superseded or uncommitted directories, relative to the root.

        They are safe to delete when no job is writing and no reader is using an older version.
        """
        active_folders = {
            folder for folders in self.segments(table).values() for folder in folders
        }
        segments = [join(table.name, name) for name in self._names(table.name)]
        folders = [
            folder
            for segment in segments
            for folder in self._folders_of(segment).values()
        ]
        return [folder for folder in folders if folder not in active_folders]

    def _names(self, folder: str) -> list[str]:
        return self._files.names(join(self.root, folder))

    def _folders_of(self, segment: str) -> dict[str, str]:
        names = [name for name in self._names(segment) if name.startswith("part=")]
        return {name.removeprefix("part="): join(segment, name) for name in names}

    @staticmethod
    def _partition(table: Table) -> Column:
        return F.expr(table.partition).cast("string")

    def _add(self, table: Table, df: DataFrame, gather: bool = True) -> DataFrame:
        tombstone_flag = (
            F.col("_removed")
            if "_removed" in df.columns
            else F.lit(None).cast("boolean")
        )
        metadata_columns = F.lit(self._manifest["version"]).alias(
            "_version"
        ), tombstone_flag.alias("_removed")
        new_folders = self._write(
            table, df.select(*column_names(table.layout), *metadata_columns), gather
        )
        if partitions_to_compact := [
            name
            for name in new_folders
            if len(self.segments(table)[name]) > MAX_SEGMENTS
        ]:
            self.compact(table, partitions_to_compact)
        return self._live(self._scan(table, list(new_folders.values())))

    def _write(
        self, table: Table, df: DataFrame, gather: bool = True
    ) -> dict[str, str]:
        segment = join(
            table.name, f"{self._manifest['version']:08d}-{uuid.uuid4().hex}"
        )
        output_df = df.withColumn("part", self._partition(table))
        output_df = output_df.hint("rebalance", "part") if gather else output_df
        output_df.write.partitionBy("part").parquet(join(self.root, segment))
        new_folders = self._folders_of(segment)
        for name, folder in new_folders.items():
            self.segments(table).setdefault(name, []).append(folder)
        return new_folders

    @staticmethod
    def _not_superseded(
        table: Table, df: DataFrame, upserts_df: DataFrame
    ) -> DataFrame:
        latest_versions_df = upserts_df.groupBy(*table.key).agg(
            F.max("_version").alias("_last")
        )
        joined_df = join_null_safe(df, latest_versions_df, table.key, "left")
        return joined_df.where("_last is null or _version = _last").drop("_last")

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.layout}, _version int, _removed boolean"
        )
        df = reader.parquet(
            *[escape_glob(join(self.root, folder)) for folder in folders]
        )
        return df if folders else df.limit(0)

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        return df.where("_removed is null").drop("_version", "_removed")

    def _publish(self) -> None:
        manifest_dir = join(self.root, "manifests")
        temp_path = join(manifest_dir, f"draft-{uuid.uuid4().hex}")
        self._files.write_text(temp_path, json.dumps(self._manifest))
        manifest_path = join(manifest_dir, f"{self._manifest['version']:010d}.json")
        if not self._files.rename_if_absent(temp_path, manifest_path):
            raise ConcurrentCommitError(f"another writer has published {manifest_path}")
