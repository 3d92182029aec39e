"""Locate and read the help desk's source tables in an input directory."""

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from deskclock.errors import MissingInputError
from deskclock.session import run_together
from deskclock.sources.folders import list_supported_files
from deskclock.sources.text_tables import read_text_table
from deskclock.storage.files import FileSystem, escape_glob, join
from deskclock.storage.scratch import lasting_scratch

# Alternative export names for a table, tried after its canonical name.
TABLE_ALIASES = {"support_conversations": ["conversations"]}
PARQUET_SUFFIXES = (".parquet", "")
TEXT_SUFFIXES = (".csv", ".jsonl", ".ndjson", ".json")


def get_candidate_names(table: str) -> list[str]:
    """Return the table's name and aliases in lookup order."""
    return [table, *TABLE_ALIASES.get(table, [])]


class InputFolder:
    """An input directory with one entry per table, named after that table.

    An entry is a file or directory of Parquet (``NAME.parquet`` or ``NAME/``), CSV or JSON
    (``NAME.csv`` etc.). If there is no top-level match, subdirectories are searched
    case-insensitively and the first path in sort order is used. CSV and JSON columns are read as
    strings and cast later in staging.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._files = FileSystem(spark, self.path)
        self._tables: dict[str, DataFrame] = {}

    def entry_of(self, table: str) -> str:
        """Return the relative path of the file or subdirectory that contains a table."""
        if entry := self._find(table):
            return entry
        raise MissingInputError(f"table '{table}' is missing from {self.path}")

    def path_of(self, table: str) -> str:
        """Return the full path of a table's file or subdirectory."""
        return join(self.path, self.entry_of(table))

    def read_all(self, tables: Iterable[str]) -> list[DataFrame]:
        """Read multiple tables concurrently."""
        return run_together(
            self.spark, [partial(self.__getitem__, table) for table in tables]
        )

    def __contains__(self, table: str) -> bool:
        return self._find(table) is not None

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(self.entry_of(table))
        return self._tables[table]

    def _find(self, table: str) -> str | None:
        candidates = [
            name + suffix
            for name in get_candidate_names(table)
            for suffix in PARQUET_SUFFIXES + TEXT_SUFFIXES
        ]
        for name in candidates:
            if self._files.exists(join(self.path, name)):
                return name
        return min(
            (p for p in self._all_files if p.split("/")[-1].lower() in candidates),
            default=None,
        )

    @cached_property
    def _all_files(self) -> list[str]:
        return list(list_supported_files(self.spark, self.path))

    def _read(self, entry: str) -> DataFrame:
        if not entry.lower().endswith(TEXT_SUFFIXES):
            return self.spark.read.parquet(escape_glob(join(self.path, entry)))
        with lasting_scratch():
            return read_text_table(self.spark, self.path, entry)
