"""Deterministic partitioning of training data into shards of bounded size.

Sharding is independent of the cluster and the storage layout, which makes training reproducible.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData

SHARD = "_shard"

SHARDS_PER_WAVE = 8
# Each shard gets its own task up to this limit. Above it, tasks process several shards in sequence.
MAX_TASKS = 50_000


def shard_count(num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a shard count that gives each shard between ``min_rows`` and ``max_rows`` rows.

    Where possible, this is a multiple of a typical core count, so the last wave of tasks is full.
    """
    waves = math.ceil(num_rows / max_rows / SHARDS_PER_WAVE)
    return max(
        1, min(waves * SHARDS_PER_WAVE, math.ceil(num_rows / min(min_rows, max_rows)))
    )


def partition_by_shard(df: DataFrame, shard_id: Column, num_shards: int) -> DataFrame:
    """Add a zero-based ``SHARD`` ID and distribute the shards evenly across partitions.

    With few shards, hash partitioning would often assign two to one task and none to another.
    """
    sharded_df = df.withColumn(SHARD, shard_id.cast("int"))
    return sharded_df.repartitionById(min(num_shards, MAX_TASKS), SHARD)


def group_by_shard(df: DataFrame, shard_id: Column, num_shards: int) -> GroupedData:
    """Partition and group by shard, for NumPy code that processes one shard at a time."""
    return partition_by_shard(df, shard_id, num_shards).groupBy(SHARD)


def as_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.combine_chunks().flatten().to_numpy().reshape(len(arrays), -1)
