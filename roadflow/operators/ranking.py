"""Row numbering for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from roadflow.sources.storage import materialize

POSITION = "position"
GROUP_SIZE = "_group_size"


def with_row_number_by_block(
    df: DataFrame, group_col: str, block_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``POSITION`` within its group, and the ``GROUP_SIZE``.

    ``block_col`` must split each group into contiguous ranges in ``order_by`` order. Rows are
    numbered within their block and then offset by the row count of the preceding blocks, so only
    one count per block is shuffled by group.
    """
    group_window = Window.partitionBy(group_col)
    block_size = col("count")
    offsets_df = (
        df.groupBy(group_col, block_col)
        .count()
        .select(
            group_col,
            block_col,
            (
                F.sum(block_size).over(group_window.orderBy(block_col)) - block_size
            ).alias("_offset"),
            F.sum(block_size).over(group_window).alias(GROUP_SIZE),
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(group_col, block_col).orderBy(*order_by)
    )
    return (
        df.withColumn(POSITION, block_row_number)
        .join(offsets_df, [group_col, block_col])
        .withColumn(POSITION, col("_offset") + col(POSITION))
        .drop("_offset")
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number each group's rows in any total order, using Spark's range partitions as the blocks.

    Range bounds are sampled, so the partitioned rows are materialized before being read twice.
    """
    partitioned_df = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    numbered_df = with_row_number_by_block(
        materialize(partitioned_df, "ranges"), group_col, "_range", order_by
    )
    return numbered_df.drop("_range", GROUP_SIZE)


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with their 1-based ``POSITION``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias(POSITION), "*")
