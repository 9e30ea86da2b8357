"""Per-site time series operators that avoid sorting an entire site in one task.

The data is skewed: one interchange can produce a third of all readings. Each series is therefore
partitioned into time blocks. Window functions run within a block, and state from earlier blocks
(a row count or the last few rows) is propagated through one summary row per block.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    floor,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    pmod,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadflow.functions.clock import epoch_day
from roadflow.functions.search import count_below
from roadflow.operators.joins import join_lookup
from roadflow.operators.ranking import GROUP_SIZE, POSITION, with_row_number_by_block
from roadflow.schemas import READING_ID, SITE, TIME, VOLUME
from roadflow.settings import GROUP_ROWS
from roadflow.sources.storage import materialize

BLOCK = "_block"
BLOCK_DAYS = 28
MAX_SLICES_PER_BLOCK = 2**32
SAMPLES_PER_SLICE = 128

SPLIT, TRAIN, TEST = "split", "train", "test"
TRAIN_FRACTION = 0.8


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Supports filter pushdown, unlike ``dropna``."""
    return rows.filter(
        reduce(and_, (col(name).isNotNull() for name in columns), lit(True))
    )


def latest_versions(
    readings: DataFrame, keys: Sequence[str] = (SITE, TIME)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the highest reading ID.

    Partial aggregation removes duplicates before the shuffle, however many there are.
    """
    value_cols = [name for name in readings.columns if name not in keys]
    latest = readings.groupBy(*keys).agg(
        *[max_by(c, READING_ID).alias(c) for c in value_cols]
    )
    return latest.select(*readings.columns)


def to_series(
    readings: DataFrame,
    required: Sequence[str] = (VOLUME,),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Convert raw readings to time series, keeping the latest version per site and timestamp.

    Readings with a null ``required`` measurement are dropped before deduplication.
    """
    valid_df = drop_incomplete(readings, [SITE, TIME, *required])
    columns = [READING_ID, SITE, TIME, *required, *optional]
    return latest_versions(valid_df.select(*columns)).drop(READING_ID)


def to_blocked_series(
    readings: DataFrame,
    required: Sequence[str] = (VOLUME,),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Like ``to_series``, but with block IDs, assigned before deduplication to save a shuffle."""
    valid_df = drop_incomplete(readings, [SITE, TIME, *required])
    blocked = with_blocks(valid_df.select(READING_ID, SITE, TIME, *required, *optional))
    return latest_versions(blocked, (SITE, BLOCK, TIME)).drop(READING_ID)


def _compute_slice_boundaries(coarse_df: DataFrame) -> DataFrame:
    """Compute boundaries that evenly split blocks with too many distinct timestamps.

    Timestamps are sampled by hash, so the boundaries are deterministic.
    """
    max_rows = GROUP_ROWS.of(coarse_df.sparkSession)
    sample_modulus = max(1, max_rows // SAMPLES_PER_SLICE)
    samples_per_slice = max_rows // sample_modulus
    boundaries = F.filter(
        sort_array("_sample"), lambda _, i: (i + 1) % samples_per_slice == 0
    )
    return (
        coarse_df.filter(pmod(xxhash64(TIME), sample_modulus) == 0)
        .groupBy(SITE, BLOCK)
        .agg(collect_set(TIME).alias("_sample"))
        .filter(size("_sample") > samples_per_slice)
        .select(SITE, BLOCK, boundaries.alias("_cuts"))
    )


def with_blocks(rows: DataFrame) -> DataFrame:
    """Add ``BLOCK``, an ID that increases with time within a site, if not already present.

    A block covers four weeks of one site. Oversized blocks are split into slices with roughly
    equal row counts, so blocks stay small even for sites with high-frequency or bursty readings.
    """
    if BLOCK in rows.columns:
        return rows
    # A non-nullable join key needs no null filter, so both sides of a join can reuse one shuffle.
    period_index = coalesce(floor(epoch_day(col(TIME)) / BLOCK_DAYS), lit(0))
    coarse_df = rows.withColumn(BLOCK, period_index * MAX_SLICES_PER_BLOCK)
    boundaries = _compute_slice_boundaries(coarse_df)
    if boundaries.isEmpty():
        return coarse_df
    joined = join_lookup(coarse_df, materialize(boundaries, "cuts"), SITE, BLOCK)
    block_id = col(BLOCK) + count_below(col("_cuts"), col(TIME))
    return joined.select(*rows.columns, block_id.alias(BLOCK))


def block_window() -> WindowSpec:
    """Return a window partitioned by site and block and ordered by time."""
    return Window.partitionBy(SITE, BLOCK).orderBy(TIME)


def lag_rows(column: str, offset: int) -> Column:
    """Lag a column by ``offset`` rows within its series, for use with ``with_lag_columns``."""
    return lag(column, offset).over(block_window()) if offset else col(column)


def with_lag_columns(
    series: DataFrame, max_lag: int, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns built from ``lag_rows`` expressions with offsets of at most ``max_lag``.

    Each block is temporarily padded with copies of the preceding ``max_lag`` rows. Blocks are never
    empty, so these overlap rows are always in the tails of the preceding ``max_lag`` blocks.
    """
    blocked = with_blocks(series).repartition(SITE, BLOCK)
    recency_rank = row_number().over(
        Window.partitionBy(SITE, BLOCK).orderBy(desc(TIME))
    )
    tail_cols = [
        TIME,
        *[name for name in blocked.columns if name not in (SITE, BLOCK, TIME)],
    ]
    tails = (
        blocked.withColumn("_from_end", recency_rank)
        .filter(col("_from_end") <= max_lag)
        .groupBy(SITE, BLOCK)
        .agg(sort_array(collect_list(struct(*tail_cols))).alias("_tail"))
    )
    lookback_window = Window.partitionBy(SITE).orderBy(BLOCK).rowsBetween(-max_lag, -1)
    preceding_rows = reverse(flatten(collect_list("_tail").over(lookback_window)))
    overlap_df = (
        tails.withColumn("_before", F.slice(preceding_rows, 1, max_lag))
        .select(SITE, BLOCK, inline("_before"), lit(True).alias("_lead_in"))
        .repartition(SITE, BLOCK)
    )
    # Both sides are co-partitioned, so the union needs no additional shuffle.
    return (
        blocked.withColumn("_lead_in", lit(False))
        .unionByName(overlap_df)
        .withColumns(dict(columns))
        .filter(~col("_lead_in"))
        .drop("_lead_in")
    )


def lag_24_hours(column: str) -> Column:
    """Return a column's value exactly 24 hours earlier, or null if the series has no such row.

    The window is partitioned by site and time of day, so each partition has at most one row per day.
    """
    timestamp = col(TIME)
    time_of_day = timestamp - timestamp.cast("date").cast("timestamp_ntz")
    window = Window.partitionBy(SITE, time_of_day).orderBy(timestamp)
    is_previous_day = epoch_day(lag(timestamp).over(window)) == epoch_day(timestamp) - 1
    return when(is_previous_day, lag(column).over(window))


def with_positions(series: DataFrame) -> DataFrame:
    """Add each row's 1-based ``position`` in its series and the series length, ``GROUP_SIZE``."""
    return with_row_number_by_block(with_blocks(series), SITE, BLOCK, [TIME])


def split_by_time(
    series: DataFrame, train_fraction: float = TRAIN_FRACTION, warm_up: int = 0
) -> DataFrame:
    """Split each series chronologically into train and test sets, rounding the train size down.

    Adds ``position``, ``split`` and the site's ``n_train``. The first ``warm_up`` rows belong to
    neither set: their positions are at most 0 and their split is null.
    """
    position = col(POSITION)
    n_eligible = greatest(col(GROUP_SIZE) - warm_up, lit(0))
    n_train = floor(n_eligible * lit(Decimal(str(train_fraction)))).cast("long")
    split = when(position > col("n_train"), TEST).when(position > 0, TRAIN)
    return (
        with_positions(series)
        .withColumns({POSITION: position - warm_up, "n_train": n_train})
        .withColumn(SPLIT, split)
        .drop(GROUP_SIZE)
    )


def split_materialized_series(series: DataFrame) -> DataFrame:
    """Add ``split`` and ``n_train``, as in ``split_by_time``, to a table that is read repeatedly.

    Only the timestamps are sorted, and only once. Rows are then compared with their site's last
    training timestamp.
    """
    train_cutoff = F.max(when(col(SPLIT) == TRAIN, col(TIME))).alias("_until")
    cutoffs = (
        split_by_time(series.select(SITE, TIME))
        .groupBy(SITE, "n_train")
        .agg(train_cutoff)
    )
    split = when(col(TIME) <= col("_until"), TRAIN).otherwise(TEST)
    joined = join_lookup(series, materialize(cutoffs, "split"), SITE, how="inner")
    return joined.withColumn(SPLIT, split).drop("_until")


def latest_rows(series: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows per site, ranked by ``rows_back`` (1 is the most recent).

    Spark applies the limit per partition before the shuffle, so no task receives an entire site.
    """
    recency_rank = row_number().over(Window.partitionBy(SITE).orderBy(desc(TIME)))
    return series.withColumn("rows_back", recency_rank).filter(
        col("rows_back") <= count
    )


def select_site(rows: DataFrame, site: str | None = None) -> DataFrame:
    """Filter to the given site, defaulting to the site with the earliest reading."""
    if site is None:
        first_row = (
            drop_incomplete(rows, [SITE, TIME]).orderBy(TIME, SITE).select(SITE).first()
        )
        site = first_row[SITE] if first_row else None
    return rows.filter(col(SITE) == site)
