"""Restores a ``(file_name, line_no, line)`` table as text files, preserving every line exactly.

The output layout is ``files/delivery=<id>/archived_file=<digest>/part=<number>``. File names are
hashed because they may exceed the length limit for directory names; ``names/<id>`` maps each digest
back to its name. Each batch (``delivery``) is committed atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, floor, row_number, sha2, when
from pyspark.sql.streaming import DataStreamReader

from graphweft.plans.filesystem import join_path, glob_paths, move
from graphweft.plans.frames import create_empty_df

_DIGEST = "archived_file"
_NAMES = f"file_name STRING, {_DIGEST} STRING"
_BYTE_ORDER_MARK = "\ufeff"


def unpack_archive(
    archive_df: DataFrame, folder: str, lines_per_part: int = 10_000_000
) -> None:
    """Write the archived files that are not yet in ``folder`` as a new batch.

    A file longer than ``lines_per_part`` is written by several tasks, as parts of one subdirectory.
    """
    spark = archive_df.sparkSession
    batch_id = uuid.uuid4().hex
    new_lines = archive_df.join(
        _read_unpacked_file_names(spark, folder), "file_name", "left_anti"
    )
    digest = sha2("file_name", 256).alias(_DIGEST)
    file_names = new_lines.select("file_name").distinct().select("file_name", digest)
    file_names.write.parquet(join_path(folder, "names", batch_id))

    parts = new_lines.select(
        "*", digest, floor(col("line_no") / lines_per_part).alias("part")
    )
    is_first = (
        row_number().over(Window.partitionBy(_DIGEST, "part").orderBy("line_no")) == 1
    )
    # Readers strip one leading byte-order mark per file, so add one to preserve the line's own.
    extra_bom = when(
        is_first & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    text_df = parts.select(_DIGEST, "part", concat_ws("", extra_bom, "line"))
    staging_path = join_path(folder, f"unfinished-{batch_id}")
    text_df.write.partitionBy(_DIGEST, "part").text(staging_path)
    move(spark, staging_path, join_path(folder, "files", f"delivery={batch_id}"))


def is_unpacked_archive(spark: SparkSession, folder: str) -> bool:
    """Return whether ``unpack_archive`` has committed a batch to ``folder``."""
    return bool(_list_committed_batches(spark, folder))


def read_archived_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read ``(file_name, line)`` rows from the batches committed so far."""
    files_path = join_path(folder, "files")
    if not glob_paths(spark, join_path(files_path, "*", f"{_DIGEST}=*")):
        return reader.text(files_path).selectExpr(
            "_metadata.file_name", "value AS line"
        )
    reader = reader.schema(
        f"value STRING, delivery STRING, {_DIGEST} STRING, part STRING"
    )
    # Archived lines have no line terminator, so any carriage return is part of the content.
    text_df = reader.text(files_path, lineSep="\n")
    return text_df.join(_read_unpacked_file_names(spark, folder), _DIGEST).selectExpr(
        "file_name", "value line"
    )


def _list_committed_batches(spark: SparkSession, folder: str) -> list[str]:
    paths = glob_paths(spark, join_path(folder, "files", "delivery=*"))
    return [path.rpartition("=")[2] for path in paths]


def _read_unpacked_file_names(spark: SparkSession, folder: str) -> DataFrame:
    paths = [
        join_path(folder, "names", batch_id)
        for batch_id in _list_committed_batches(spark, folder)
    ]
    return (
        spark.read.schema(_NAMES).parquet(*paths)
        if paths
        else create_empty_df(spark, _NAMES)
    )
