"""Warehouse layers of Parquet tables that are rebuilt by full refresh."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskclock.errors import MissingInputError, UnsafeOutputError
from deskclock.session import run_together
from deskclock.storage.files import FileSystem, escape_glob, join
from deskclock.storage.scratch import scratch_path

STATUS_FILE = "_status"
COMPLETE = "complete"

# Dependency order: each layer is derived from the layers before it.
LAYER_ORDER = ["raw", "staging", "journey", "service_metrics", "escalation", "report"]

# Layers are written once and read often. Spark's default, Snappy, takes about a third more space.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing by ``keys``. Identically bucketed tables join on them without a shuffle."""

    keys: Sequence[str]
    count: int

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.count, *self.keys)


class Warehouse:
    """Tables stored at ``root/LAYER/TABLE`` as plain Parquet that any tool can read.

    A layer is available only if its latest build completed and no upstream layer has been rebuilt
    since. This prevents jobs from reading a mix of stale and fresh tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._files = FileSystem(spark, self.root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, or create one in scratch space if no root is given."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def is_complete(self, layer_name: str) -> bool:
        """Check whether the layer's latest build completed and has not been invalidated."""
        return self._status(layer_name)[0] == COMPLETE

    def layer(self, layer_name: str) -> "StoredLayer":
        """Open a completed layer for reading."""
        state, table_metadata = self._status(layer_name)
        if state != COMPLETE:
            raise MissingInputError(
                f"layer '{layer_name}' is missing or unfinished in {self.root}"
            )
        return StoredLayer(self.spark, join(self.root, layer_name), table_metadata)

    @contextmanager
    def building(self, layer_name: str) -> Iterator["StoredLayer"]:
        """Yield the layer for writing and mark it complete if the block succeeds.

        Downstream layers are marked outdated immediately, though their files remain readable.
        Writes overwrite tables, so a non-empty directory without a status file is rejected.
        """
        existing_entries = self._files.names(join(self.root, layer_name))
        if existing_entries and STATUS_FILE not in existing_entries:
            raise UnsafeOutputError(
                f"{join(self.root, layer_name)} holds files that are not a layer's"
            )
        # Invalidate in reverse order so a crash leaves no complete layer after an outdated one.
        for downstream_layer in reversed(
            list(dropwhile(layer_name.__ne__, LAYER_ORDER))[1:]
        ):
            if self.is_complete(downstream_layer):
                self._files.write_text(self._status_file(downstream_layer), "outdated")
        self._files.write_text(self._status_file(layer_name), "building")
        layer = StoredLayer(self.spark, join(self.root, layer_name), {})
        yield layer
        self._files.write_text(
            self._status_file(layer_name), f"{COMPLETE}\n{json.dumps(layer.written)}"
        )

    def require_outside(self, layer_name: str, input_folder: str) -> None:
        """Raise an error if building the layer would overwrite its own input files."""
        layer_uri = join(self._files.uri(join(self.root, layer_name)), "")
        if join(FileSystem(self.spark, input_folder).uri(input_folder), "").startswith(
            layer_uri
        ):
            raise UnsafeOutputError(
                f"the input {input_folder} lies within layer '{layer_name}'"
            )

    def _status(self, layer_name: str) -> tuple[str, dict[str, dict]]:
        path = self._status_file(layer_name)
        text = self._files.read_text(path) if self._files.exists(path) else ""
        state, _, metadata_json = text.partition("\n")
        return state, json.loads(metadata_json or "{}")

    def _status_file(self, layer_name: str) -> str:
        return join(self.root, layer_name, STATUS_FILE)


class StoredLayer:
    """The tables of one layer, accessible by name.

    ``written`` holds the schema and any bucket spec of each table from the latest build, so opening
    one does not trigger a Spark job. The directory may also contain tables from earlier builds.
    """

    def __init__(self, spark: SparkSession, path: str, table_metadata: dict[str, dict]):
        self.spark = spark
        self.path = path
        self.written = table_metadata
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            path = join(self.path, table)
            if not FileSystem(self.spark, path).exists(path):
                raise MissingInputError(f"table '{table}' is missing from {self.path}")
            self._tables[table] = self._open(table, path)
        return self._tables[table]

    def buckets_of(self, table: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        bucket_metadata = self.written.get(table, {}).get("buckets")
        return BucketSpec(**bucket_metadata) if bucket_metadata else None

    def table_names(self) -> list[str]:
        """Return the names of the stored tables in alphabetical order."""
        names = FileSystem(self.spark, self.path).names(self.path)
        return [name for name in names if not name.startswith(("_", "."))]

    def write(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written data."""
        path = join(self.path, table)
        metadata = df.schema.jsonValue()
        # Spark's catalog treats locations as globs, so skip bucketing if the path looks like one.
        if bucket_spec and escape_glob(path) == path:
            writer = bucket_spec.gather(df).write.bucketBy(
                bucket_spec.count, *bucket_spec.keys
            )
            with self._catalog_entry(path) as (name, location):
                writer.saveAsTable(
                    name, "parquet", "overwrite", path=location, compression=COMPRESSION
                )
            metadata["buckets"] = asdict(bucket_spec)
        else:
            df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
        self.written[table] = metadata
        self._tables.pop(table, None)
        return self[table]

    def write_all(
        self, tables: Mapping[str, DataFrame], **bucket_specs: BucketSpec | None
    ) -> list[DataFrame]:
        """:meth:`write` independent tables concurrently, with optional bucket specs by table."""
        jobs = [
            partial(self.write, name, df, bucket_specs.get(name))
            for name, df in tables.items()
        ]
        return run_together(self.spark, jobs)

    def _open(self, table: str, path: str) -> DataFrame:
        if table not in self.written:
            return self.spark.read.parquet(escape_glob(path))
        schema = StructType.fromJson(self.written[table])
        bucket_spec = self.buckets_of(table)
        if not bucket_spec or escape_glob(path) != path:
            return self.spark.read.schema(schema).parquet(escape_glob(path))
        with self._catalog_entry(path) as (name, location):
            escaped_location = location.replace("'", r"\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(bucket_spec.keys)}) INTO {bucket_spec.count} BUCKETS "
                f"LOCATION '{escaped_location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _catalog_entry(self, path: str) -> Iterator[tuple[str, str]]:
        """Yield a temporary table name and location, since bucketing requires a catalog table.

        The table is external, so dropping it on exit leaves its files in place.
        """
        name = f"deskclock_{uuid.uuid4().hex}"
        try:
            yield name, FileSystem(self.spark, path).uri(path)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
