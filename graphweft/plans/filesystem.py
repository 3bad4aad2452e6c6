"""Hadoop FileSystem helpers for operations that the DataFrame API lacks, on any storage backend."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Append ``parts`` to a directory path, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a directory written by this run to ``destination``, which must not exist."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, destination
    )
    if fs.exists(dst_path):
        raise FileExistsError(f"{destination} already exists")
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"{source} could not be renamed to {destination}")


def remove_empty_dir(spark: SparkSession, location: str) -> None:
    """Delete an empty directory created by this run."""
    fs, path = _get_fs_and_path(spark, location)
    fs.delete(path, False)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as Spark resolves it: an absolute URI with its file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def delete_now(spark: SparkSession, location: str) -> None:
    """Delete a directory that this application wrote and registered with ``delete_at_exit``."""
    fs, path = _get_fs_and_path(spark, location)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def delete_at_exit(spark: SparkSession, location: str) -> None:
    """Register a directory written by this application for deletion when the application exits."""
    fs, path = _get_fs_and_path(spark, location)
    fs.deleteOnExit(path)


def _get_fs_and_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
