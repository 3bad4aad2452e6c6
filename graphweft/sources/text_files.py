"""Read, validate and write edge-list files (``src dst``) and vertex files (``id,name``).

Neither format has a header or quoting. Each line is tagged with an ``outcome``, so that a load can
count, quarantine or reject malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, trim, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from graphweft.errors import MalformedInputError
from graphweft.functions.text import (
    sanitize_field,
    comma_count,
    comma_field,
    leading_fields,
    parse_strict_long,
)
from graphweft.sources.archives import read_archived_lines, is_unpacked_archive

OK, SKIPPED = "ok", "skipped"
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_VALUE = "bad_value"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line)`` rows from a text file, a directory or an unpacked archive."""
    return _lines(spark, spark.read, path)


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream ``(file_name, line)`` rows from a directory, processing each file once."""
    return _lines(
        spark, spark.readStream.option("maxFilesPerTrigger", files_per_batch), input_dir
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``src``, ``dst`` and ``outcome``.

    Spaces and tabs separate fields, and fields after the second are ignored. Blank lines and
    lines that start with ``#`` are skipped.
    """
    src_field, dst_field = leading_fields(col("line"))
    tokenized = lines.withColumns({"_first": src_field, "_second": dst_field})
    src_field = col("_first")
    dst_field = col("_second")
    parsed = tokenized.withColumns(
        {"src": parse_strict_long(src_field), "dst": parse_strict_long(dst_field)}
    )
    outcome = (
        when((src_field == "") | src_field.startswith("#"), SKIPPED)
        .when(dst_field == "", TOO_FEW_FIELDS)
        .when(col("src").isNull() | col("dst").isNull(), BAD_ID)
        .otherwise(OK)
    )
    return parsed.withColumn("outcome", outcome).drop("_first", "_second")


def parse_vertex_lines(lines: DataFrame, properties: str = "name STRING") -> DataFrame:
    """Parse the ``line`` column, adding ``id``, the declared ``properties`` and ``outcome``.

    The id may be padded with spaces, and extra fields are ignored. Strings are kept verbatim; for
    other types, an empty field becomes null.
    """
    line = col("line")
    schema = StructType.fromDDL(properties)
    columns = {"id": parse_strict_long(trim(comma_field(line, 1)))}
    outcome = when(comma_count(line) < len(schema), TOO_FEW_FIELDS).when(
        isnull("id"), BAD_ID
    )
    for position, field in enumerate(schema, start=2):
        raw_value = comma_field(line, position)
        columns[field.name] = raw_value.try_cast(field.dataType)
        outcome = outcome.when(isnull(field.name) & (raw_value != ""), BAD_VALUE)
    return lines.withColumns(columns).withColumn("outcome", outcome.otherwise(OK))


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid edge or vertex."""
    return parsed.where(col("outcome") == OK)


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(file_name, line, outcome)`` for lines that are neither valid nor skipped."""
    malformed = parsed.where(~col("outcome").isin(OK, SKIPPED))
    return malformed.select("file_name", "line", "outcome")


def extract_edges(parsed: DataFrame) -> DataFrame:
    """Return ``(file_name, src, dst, weight)`` for valid edge lines, with weight set to 1."""
    return filter_valid_lines(parsed).select(
        "file_name", "src", "dst", lit(1).alias("weight")
    )


def read_edge_list(
    spark: SparkSession,
    path: str,
    *,
    quarantine: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read edges from edge-list files, keeping duplicates and self-loops.

    Malformed lines are written to the ``quarantine`` path, if given. In strict mode, any malformed
    line then raises ``MalformedInputError``.
    """
    parsed = parse_edge_lines(read_lines(spark, path))
    _quarantine_malformed(filter_malformed_lines(parsed), quarantine, strict)
    return extract_edges(parsed)


def read_vertex_file(
    spark: SparkSession,
    path: str,
    properties: str = "name STRING",
    *,
    quarantine: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read one vertex per valid line. Malformed lines are handled as in ``read_edge_list``."""
    parsed = parse_vertex_lines(read_lines(spark, path), properties)
    _quarantine_malformed(filter_malformed_lines(parsed), quarantine, strict)
    return filter_valid_lines(parsed).drop("file_name", "line", "outcome")


def format_edge_line() -> Column:
    """Format an edge as a line of an edge-list file."""
    return concat_ws(" ", col("src").cast("string"), col("dst").cast("string"))


def format_vertex_line(name: Column) -> Column:
    """Format a vertex as a line of a vertex file."""
    return concat_ws(",", col("id").cast("string"), sanitize_field(name))


def _lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    if is_unpacked_archive(spark, path):
        return read_archived_lines(spark, reader, path)
    return reader.text(path).selectExpr("_metadata.file_name", "value AS line")


def _quarantine_malformed(
    malformed: DataFrame, quarantine: str | None, strict: bool
) -> None:
    if quarantine:
        malformed.write.parquet(quarantine)
    example = malformed.first() if strict else None
    if example:
        raise MalformedInputError(
            f"{malformed.count()} malformed line(s), such as {example.line!r} "
            f"in {example.file_name} ({example.outcome})"
            + (f"; all are listed in {quarantine}" if quarantine else "")
        )
