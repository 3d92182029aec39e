"""List the files in a data folder and map each one to its source table."""

import re
from collections import defaultdict
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from deskclock.sources.landing import FORMATS
from deskclock.storage.files import FileSystem, escape_glob, join

# Maps a keyword in a file or folder name to its source table. The first matching entry wins.
TABLE_NAME_KEYWORDS = {
    "event": "conversation_events",
    "conversation": "conversations",
    "agent": "agents",
    "account": "accounts",
}


def get_extension(path: str) -> str:
    """Return the lowercase file extension, or an empty string if the file name has no dot."""
    _, dot, suffix = path.rpartition("/")[2].rpartition(".")
    return suffix.lower() if dot else ""


def source_table(path: str) -> str | None:
    """Infer the source table from the file name, falling back to the nearest matching folder."""
    for name in reversed(path.split("/")):
        words = {
            word.lower().removesuffix("s")
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        }
        if tables := [
            table for word, table in TABLE_NAME_KEYWORDS.items() if word in words
        ]:
            return tables[0]
    return None


def list_supported_files(
    spark: SparkSession, folder: str, subpath: str = ""
) -> dict[str, list[str]]:
    """Recursively list supported files, mapping each to the URI paths of its part files.

    A regular file has a single part. A directory with a supported extension, as written by Spark,
    is treated as one multi-part file. Listing goes through Spark, so names starting with an
    underscore or a dot are ignored. ``subpath`` restricts the listing to that entry of the folder.
    """
    file_system = FileSystem(spark, folder)
    files = defaultdict(list)
    if not file_system.exists(join(folder, subpath)):
        return {}
    root = join(unquote(file_system.uri_path(folder)), "")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    for uri in sorted(reader.load(escape_glob(join(folder, subpath))).inputFiles()):
        part_path = urlsplit(uri).path
        names = unquote(part_path).removeprefix(root).split("/")
        depth = next(
            (i for i, name in enumerate(names) if get_extension(name) in FORMATS), None
        )
        if depth is not None:
            files["/".join(names[: depth + 1])].append(part_path)
    return dict(files)
