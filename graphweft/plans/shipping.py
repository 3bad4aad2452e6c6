"""Distribution of the library's source code to the executors."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import graphweft
from graphweft.plans.checkpoints import new_scratch_path
from graphweft.plans.filesystem import write_file

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, unless it was loaded from an archive."""
    context = spark.sparkContext
    package_dir = Path(graphweft.__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_contexts.add(context)
