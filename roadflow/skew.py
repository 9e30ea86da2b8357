"""Broadcast size checks and key salting for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from roadflow.settings import BROADCAST_BYTES, GROUP_ROWS
from roadflow.sources.storage import estimated_bytes, materialize

SLICES = "_slices"
SALT = "_salt"

# Broadcasting the hot keys avoids a skewed shuffle, so they get a higher limit than other tables.
MAX_HOT_KEYS_BYTES = 256 * 1024 * 1024

# Skip the memory estimate when a table's on-disk size is this many times smaller than the limit.
MAX_COMPRESSION_RATIO = 256
BYTES_PER_FIELD = 16


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of scalar and numeric array columns."""
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    array_sizes = [
        array_size(name).cast("long") * BYTES_PER_FIELD
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    fixed_size = count("*") * (BYTES_PER_FIELD * len(df.columns))
    return sum(
        size or 0
        for size in df.agg(fixed_size, *map(F.sum, string_sizes + array_sizes)).first()
    )


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a DataFrame is small enough to broadcast, allowing for file compression."""
    disk_bytes = estimated_bytes(df)
    max_bytes = max_bytes or BROADCAST_BYTES.of(df.sparkSession)
    if disk_bytes > max_bytes:
        return False
    return (
        disk_bytes * MAX_COMPRESSION_RATIO <= max_bytes
        or _estimate_memory_bytes(df) <= max_bytes
    )


class SkewedGroups:
    """Detects hot keys with too many rows for one task and splits them into salt buckets."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.aliases = {key: f"_hot_{key}" for key in keys}
        num_buckets = ceil(count("*") / GROUP_ROWS.of(df.sparkSession))
        hot_keys = materialize(
            df.groupBy(*[col(key).alias(alias) for key, alias in self.aliases.items()])
            .agg(num_buckets.alias(SLICES))
            .filter(col(SLICES) > 1),
            "hot-groups",
        )
        # With too many hot keys to broadcast, use a shuffle join and let AQE handle its skew.
        self.groups = (
            broadcast(hot_keys)
            if is_broadcastable(hot_keys, MAX_HOT_KEYS_BYTES)
            else hot_keys
        )

    def spread(self, df: DataFrame, by: Column) -> DataFrame:
        """Salt hot keys by setting ``SALT`` to ``by`` modulo the key's bucket count."""
        salt = pmod(by, coalesce(SLICES, lit(1)))
        return self._mark(df).withColumn(SALT, salt).drop(SLICES)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt bucket, with the bucket ID in ``SALT``."""
        salts = sequence(lit(0), coalesce(SLICES, lit(1)) - 1)
        return self._mark(df).withColumn(SALT, explode(salts)).drop(SLICES)

    def _mark(self, df: DataFrame) -> DataFrame:
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in self.aliases.items()
        ]
        return df.join(self.groups, join_condition, "left").drop(*self.aliases.values())
