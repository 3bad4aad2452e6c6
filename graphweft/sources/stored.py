"""A versioned Parquet table with atomic replace, append and upsert operations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from graphweft.plans.checkpoints import materialize
from graphweft.plans.filesystem import create_marker, join_path, glob_paths
from graphweft.plans.frames import create_empty_df, union_by_name
from graphweft.plans.ordering import latest_per_key
from graphweft.plans.settings import get_table_buckets

DELETED = "_deleted"

_COMMIT_MARKER = "_COMMITTED"
_BUCKET_PREFIX = "bucket_of_"
_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class VersionedTable:
    """A Parquet table stored as one subdirectory per version.

    Writes are atomic: each goes to a new subdirectory and becomes visible only once its commit
    marker exists. Writing an existing version is a no-op, so replayed streaming batches are
    idempotent. Files are never overwritten or deleted; ``superseded`` lists the directories that a
    retention job can remove. Concurrent writers are not supported.

    Appends and upserts write only deltas. After ``fold_after`` upserts, the next one compacts the
    table into a full snapshot to keep reads cheap. If ``schema`` is given, the table reads as
    empty until its first version is committed.

    If ``bucket_by`` is set to one of the keys, snapshots are partitioned by a hash of that key,
    and ``rows_for`` scans only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        fold_after: int = 8,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.fold_after = fold_after
        self.bucket_by = bucket_by

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there are no commits."""
        return max((commit.version for commit in self._commits()), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest version."""
        return self._merged(self._live(as_of))

    def rows_for(self, wanted: DataFrame, as_of: int | None = None) -> DataFrame:
        """Read the rows whose ``bucket_by`` key is in the single-column DataFrame ``wanted``."""
        wanted = materialize(wanted.toDF(self.bucket_by).distinct())
        return self._merged(self._live(as_of), wanted=wanted)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the contents of the table with ``df``."""
        self._commit(df, _FULL, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to a table without keys."""
        if self.keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._commit(df, _ADDED, version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Replace all rows that match a key in ``df``, or delete them if ``_deleted`` is true."""
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        commits = self._live()
        if not commits:
            self.replace(df.where(~col(DELETED)).drop(DELETED), version)
        elif len(commits) > self.fold_after:
            self.replace(self._merged(commits, df), version)
        else:
            self._commit(df, _CHANGED, version)

    def revise(
        self, stale_df: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys that appear in ``stale_df`` but not in ``df``."""
        upserts = df.withColumn(DELETED, lit(False))
        changes = upserts.join(stale_df.select(*self.keys), self.keys, "full")
        self.upsert(changes.select(*upserts.columns).fillna({DELETED: True}), version)

    def superseded(self) -> list[str]:
        """List the committed directories that the latest version no longer depends on."""
        live_commits = self._live()
        return [commit.path for commit in self._commits() if commit not in live_commits]

    def _commit(self, df: DataFrame, kind: str, version: int | None) -> None:
        versions = [commit.version for commit in self._commits()]
        if version is None:
            version = max(versions, default=-1) + 1
        if version not in versions:
            commit_dir = join_path(
                self.path, f"{version:010d}-{kind}-{uuid.uuid4().hex}"
            )
            if kind == _FULL and self.bucket_by:
                self._write_buckets(df, commit_dir)
            else:
                df.write.parquet(commit_dir)
            create_marker(self.spark, join_path(commit_dir, _COMMIT_MARKER))

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in glob_paths(
            self.spark, join_path(self.path, "*-*-*", _COMMIT_MARKER)
        ):
            commit_dir = marker.removesuffix(f"/{_COMMIT_MARKER}")
            version, kind, _ = commit_dir.rpartition("/")[2].split("-")
            commits.append(_Commit(int(version), kind, commit_dir))
        return commits

    def _live(self, as_of: int | None = None) -> list[_Commit]:
        commits = [c for c in self._commits() if as_of is None or c.version <= as_of]
        snapshot_index = max(
            (i for i, c in enumerate(commits) if c.kind == _FULL), default=0
        )
        return commits[snapshot_index:]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(num_buckets))

    def _write_buckets(self, df: DataFrame, commit_dir: str) -> None:
        num_buckets = get_table_buckets(self.spark)
        bucket_col = f"{_BUCKET_PREFIX}{num_buckets}"
        bucketed = df.withColumn(bucket_col, self._bucket(num_buckets)).hint(
            "rebalance", bucket_col
        )
        bucketed.write.parquet(commit_dir, partitionBy=bucket_col)
        # Readers infer the schema from the first file, so write one even if the table is empty.
        df.limit(0).write.parquet(join_path(commit_dir, f"{bucket_col}=-1"))

    def _scan(self, commits: Sequence[_Commit], wanted: DataFrame | None) -> DataFrame:
        df = self.spark.read.parquet(*(commit.path for commit in commits))
        if (bucket_col := df.columns[-1]).startswith(_BUCKET_PREFIX):
            if wanted is not None:
                bucket_ids = wanted.select(
                    self._bucket(int(bucket_col.removeprefix(_BUCKET_PREFIX)))
                ).distinct()
                df = df.where(
                    col(bucket_col).isin(
                        [bucket_id for (bucket_id,) in bucket_ids.collect()]
                    )
                )
            df = df.drop(bucket_col)
        if wanted is None:
            return df
        return df.join(wanted, self.bucket_by, "left_semi").select(*df.columns)

    def _merged(
        self,
        commits: Sequence[_Commit],
        *pending: DataFrame,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(
                    f"no complete version of a table in {self.path}"
                )
            return create_empty_df(self.spark, self.schema)
        base = self._scan(
            [commit for commit in commits if commit.kind != _CHANGED], wanted
        )
        deltas = [
            *(self._scan([c], wanted) for c in commits if c.kind == _CHANGED),
            *pending,
        ]
        if not deltas:
            return base
        if not self.keys:
            raise ValueError(
                f"the table in {self.path} has upserts; name its keys to read it"
            )
        changes = union_by_name(
            delta.withColumn("_turn", lit(i)) for i, delta in enumerate(deltas)
        )
        latest = (
            latest_per_key(changes, self.keys, ["_turn"])
            if len(deltas) > 1
            else changes
        )
        # Both join sides are direct file scans, so Spark can split skewed keys in the base table.
        unchanged = base.join(changes, self.keys, "left_anti").select(*base.columns)
        return unchanged.union(latest.where(~col(DELETED)).select(*base.columns))
