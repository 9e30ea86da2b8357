"""Split historical tables into delivery batches to simulate incremental ingestion."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadflow.sources.tables import read_table

DEFAULT_DELIVERIES = 3
ARRIVAL_COLUMNS = {"readings": "received_at", "prediction_requests": "requested_at"}


def split_by_arrival(
    df: DataFrame, arrival_column: str, count: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split rows into batches covering equal arrival time intervals, earliest first."""
    time = col(arrival_column)
    duration = F.max(time) - F.min(time)
    # Collect the bounds as strings, because a Python datetime would pick up a time zone.
    bounds = [
        (F.min(time) + duration * (i / count)).cast("string") for i in range(count)
    ]
    starts = [lit(bound).cast("timestamp_ntz") for bound in df.agg(*bounds).first()]
    earlier_batches = [
        df.filter((time >= start) & (time < end)) for start, end in pairwise(starts)
    ]
    return [*earlier_batches, df.filter(time >= starts[-1])]


def split_by_file(
    archive: DataFrame, count: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split an archive table into batches by file name hash, keeping each file in one batch."""
    batch_id = pmod(xxhash64("file_name"), count)
    return [archive.filter(batch_id == i) for i in range(count)]


def split_into_deliveries(
    df: DataFrame, table_name: str, count: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split input rows into batches: messages by arrival time, archived lines by file."""
    if table_name in ARRIVAL_COLUMNS:
        return split_by_arrival(df, ARRIVAL_COLUMNS[table_name], count)
    return split_by_file(df, count)


def load_table_deliveries(
    spark: SparkSession, data_dir: str, table_name: str, count: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Read an input table and split it into delivery batches."""
    return split_into_deliveries(
        read_table(spark, data_dir, table_name), table_name, count
    )
