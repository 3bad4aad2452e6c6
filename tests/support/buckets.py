"""Helpers for verifying bucket pruning: a job must not read buckets it does not need."""

from pathlib import Path

from graphweft.plans.frames import create_bigint_df
from graphweft.plans.settings import get_table_buckets


def corrupt_other_buckets(spark, directory, ids):
    """Corrupt the buckets under ``directory`` that hold none of ``ids``; return the file count."""
    num_buckets = get_table_buckets(spark)
    bucket_rows = (
        create_bigint_df(spark, id=ids)
        .selectExpr(f"pmod(xxhash64(id), {num_buckets})")
        .collect()
    )
    required_dirs = {
        f"bucket_of_{num_buckets}={bucket_id}" for (bucket_id,) in [*bucket_rows, (-1,)]
    }
    part_files = Path(directory).rglob("bucket_of_*/*.parquet")
    files_to_corrupt = [
        path for path in part_files if path.parent.name not in required_dirs
    ]
    for path in files_to_corrupt:
        path.write_bytes(bytes(path.stat().st_size))
    return len(files_to_corrupt)
