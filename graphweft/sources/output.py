"""Stage and publish the outputs of a job run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from graphweft.plans.checkpoints import new_scratch_path
from graphweft.plans.filesystem import exists, join_path, move, remove_empty_dir
from graphweft.sources.stored import VersionedTable

log = logging.getLogger(__name__)


class OutputWriter:
    """Write named outputs to a directory, by default a new one next to the checkpoints.

    Unversioned outputs are staged in ``_unfinished-<run>`` and published by renaming. Publishing
    is immediate, except inside a ``with`` block, where it is deferred until the block exits
    successfully. A failed run leaves only the staging directory, so it can be retried with the
    same output directory. Published outputs are never overwritten; use ``stored`` for tables that
    need to be replaced or updated.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, "output")
        self._staging = join_path(self.folder, f"_unfinished-{uuid.uuid4().hex}")
        self._staged: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        self._in_block = False
        log.info("results go to %s", self.folder)

    def __enter__(self) -> Self:
        self._in_block = True
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._in_block = False
        if exc_type is None:
            self._publish()

    def path(self, name: str) -> str:
        """Return the current path of the output ``name``, whether staged or published."""
        is_staged = name.partition("/")[0] in self._staged
        return join_path(self._staging if is_staged else self.folder, name)

    def new_path(self, name: str) -> str:
        """Register the new output ``name`` for publishing and return its staging path."""
        top_dir = name.partition("/")[0]
        if exists(self.spark, published_path := join_path(self.folder, top_dir)):
            raise FileExistsError(f"the result {published_path} already exists")
        self._staged.add(top_dir)
        return self.path(name)

    def table(
        self, name: str, df: DataFrame, folder_per: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by ``folder_per``, and read it back."""
        df.write.parquet(self.new_path(name), partitionBy=folder_per)
        self._schemas[name] = df.schema
        self._publish()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table from this run. Reads inside a ``with`` block are invalid after it exits."""
        schema = self._schemas[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def text(self, name: str, lines: DataFrame) -> None:
        """Write a single string column as UTF-8 text files."""
        lines.write.text(self.new_path(name))
        self._publish()

    def report(self, name: str, **metrics: bool | float | list[int] | None) -> None:
        """Log run metrics and write them as a single JSON line."""
        log.info("%s: %s", name, metrics)
        metrics_df = self.spark.range(0, 1, numPartitions=1).select(
            *(lit(value).alias(metric) for metric, value in metrics.items())
        )
        metrics_df.write.json(self.new_path(name), ignoreNullFields=False)
        self._publish()

    def stored(
        self,
        name: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        bucket_by: str | None = None,
    ) -> VersionedTable:
        """Return a versioned table that later runs can replace or update."""
        return VersionedTable(
            self.spark, self.path(name), keys, schema, bucket_by=bucket_by
        )

    def _publish(self) -> None:
        if self._in_block or not self._staged:
            return
        for name in self._staged:
            move(
                self.spark, join_path(self._staging, name), join_path(self.folder, name)
            )
        self._staged.clear()
        remove_empty_dir(self.spark, self._staging)
