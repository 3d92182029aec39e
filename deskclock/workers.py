"""Helpers that make this package importable in the executors' Python workers."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from deskclock.storage.files import FileSystem
from deskclock.storage.scratch import lasting_scratch, scratch_path


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, like ``--py-files``, once per application."""
    shipped_archives = _get_shipped_archives(spark.sparkContext)
    if shipped_archives:
        return
    with lasting_scratch():
        path = scratch_path(spark, "code") + ".zip"
    FileSystem(spark, path).write_bytes(path, _build_archive())
    spark.sparkContext.addPyFile(path)
    shipped_archives.append(path)


@cache
def _get_shipped_archives(context: SparkContext) -> list[str]:
    return []


def _build_archive() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
