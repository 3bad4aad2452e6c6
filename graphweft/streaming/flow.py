"""Read the event log as a stream and write streams to versioned tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphweft.plans.checkpoints import materialize, scratch_scope
from graphweft.sources.tables import SCHEMAS

_BYTES_PER_CORE_AND_BATCH = 256 * 2**20


@dataclass(frozen=True)
class StreamingFlow:
    """A stream of changes and the callback that writes each micro-batch.

    ``store`` receives the batch and the table version to write. Versions start at 1, as 0 is
    reserved for the initial state. After a restart, Spark replays the unfinished batch with the
    same version and ``VersionedTable`` skips committed versions, so each batch is applied exactly
    once.
    """

    changes: DataFrame
    output_mode: str
    store: Callable[[DataFrame, int], None]

    def start(self, checkpoint_dir: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, with an optional trigger such as ``processingTime``."""
        writer = self.changes.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(checkpoint_dir, availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once to commit the streaming state, even if nothing is written.
        spark = self.changes.sparkSession
        with scratch_scope(spark):
            self.store(materialize(batch_df, reader=spark), batch_id + 1)


def read_events(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream follow events from a Parquet file or a directory of incoming Parquet files."""
    max_bytes = (
        bytes_per_batch
        or _BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(SCHEMAS["follow_events"]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file source accepts a single file only if the path is a glob pattern.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(parent_dir + separator + "{" + basename + "}")


def deduplicate_events(events: DataFrame, lateness: str | None = None) -> DataFrame:
    """Deduplicate events, since the log may deliver them more than once.

    By default, arbitrarily late events are accepted, so event ids stay in state indefinitely. A
    ``lateness`` such as ``"7 days"`` bounds the state and drops events behind the watermark.
    """
    return apply_watermark(events, lateness).dropDuplicates(["event_id", "event_time"])


def apply_watermark(events: DataFrame, lateness: str | None) -> DataFrame:
    """Apply a watermark on ``event_time`` if ``lateness`` is given."""
    return events.withWatermark("event_time", lateness) if lateness else events
