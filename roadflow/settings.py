"""Size limits that can be tuned per deployment through the Spark session configuration.

They control how work is distributed and never affect results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast lookup table.
BROADCAST_BYTES = Setting("spark.roadflow.broadcastBytes", 64 * 1024 * 1024)

# Row count above which a join key, a segment of a site's series or a file is split into buckets.
GROUP_ROWS = Setting("spark.roadflow.groupRows", 100_000)

# Days per partition of a stored table. An update reads only the affected partitions.
PERIOD_DAYS = Setting("spark.roadflow.periodDays", 56)
