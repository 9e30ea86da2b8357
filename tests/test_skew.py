"""Test that operators that split skewed groups match a single-machine reference computation."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    timestamp_add,
    when,
)

from roadflow.operators import features, series
from roadflow.operators.hours import HOURS_PER_BLOCK, fill_missing_hours
from roadflow.operators.joins import join_lookup
from roadflow.operators.ranking import with_row_number
from roadflow.operators.spells import find_episodes
from roadflow.settings import GROUP_ROWS
from tests.support import (
    HOUR,
    MONDAY,
    assert_same_rows,
    session_settings,
    collect_tuples,
)

SERIES_SCHEMA = "location_id string, datetime timestamp_ntz, traffic_volume int"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def timelines():
    """Return (timestamp, volume) lists for dense, sparse, mixed and single-reading sites."""
    rng = random.Random(5)
    intervals_by_site = {
        "dense": [1, 2, 30],
        "sparse": [86_400 * 30, 86_400 * 90],
        "mixed": [1, 3600, 3600, 3600, 3601, 86_400 * 20],
    }
    return {
        site: [
            (MONDAY + timedelta(seconds=offset), rng.randrange(100))
            for offset in accumulate(rng.choices(intervals, k=300))
        ]
        for site, intervals in intervals_by_site.items()
    } | {"single": [(MONDAY, 99)]}


@pytest.fixture
def rows(spark, timelines):
    records = [(site, *row) for site, timeline in timelines.items() for row in timeline]
    return spark.createDataFrame(
        random.Random(1).sample(records, len(records)), SERIES_SCHEMA
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_COALESCE_CONF, {"spark.sql.adaptive.enabled": "false"}]
)
def test_lags_span_multiple_blocks(spark, rows, timelines, settings):
    expected = [
        (
            site,
            timestamp,
            volume,
            *[timeline[i - lag][1] if i >= lag else None for lag in features.LAGS],
        )
        for site, timeline in timelines.items()
        for i, (timestamp, volume) in enumerate(timeline)
    ]
    with session_settings(spark, settings):
        assert_same_rows(features.with_lags(rows).drop(series.BLOCK), expected)


def test_rolling_means_are_null_until_window_is_full(spark):
    readings = [("A", MONDAY + HOUR * n, 10 * n) for n in (1, 2, 3, 4)]
    readings_df = spark.createDataFrame(readings, SERIES_SCHEMA)
    means_df = features.with_rolling_means(readings_df, sizes=[3]).orderBy("datetime")
    expected = [(None, None), (None, None), (20.0, None), (30.0, 20.0)]
    assert collect_tuples(means_df.select("rolling_mean_3", "prior_mean_3")) == expected


def test_time_split_uses_exact_row_counts(rows, timelines):
    expected = []
    for site, timeline in timelines.items():
        after_warm_up = timeline[24:]
        for position, (timestamp, _) in enumerate(after_warm_up, start=1):
            expected.append(
                (site, timestamp, position, position <= len(after_warm_up) * 4 // 5)
            )
    split_df = series.split_by_time(rows, warm_up=24).dropna(subset="split")
    is_train = col("split") == "train"
    assert_same_rows(
        split_df.select("location_id", "datetime", "position", is_train), expected
    )


def test_high_frequency_site_is_split_into_small_blocks(rows):
    blocks_df = series.with_blocks(rows.filter("location_id = 'dense'")).orderBy(
        "datetime"
    )
    block_ids = [
        block_id for (block_id,) in collect_tuples(blocks_df.select(series.BLOCK))
    ]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) <= 40


def test_burst_is_split_by_row_count_not_duration(spark):
    offset_micros = when(col("id") < 50_000, col("id")).otherwise(10**12)
    timestamp = timestamp_add(
        "MICROSECOND", offset_micros, lit("2021-03-01").cast("timestamp_ntz")
    )
    burst_df = (
        spark.range(50_001)
        .select(lit("A"), timestamp, "id")
        .toDF("location_id", "datetime", "id")
    )
    with session_settings(spark, {GROUP_ROWS.key: 2000}):
        lagged_pdf = (
            features.with_lags(burst_df, "id", [1]).toPandas().sort_values("id")
        )
    assert lagged_pdf[series.BLOCK].is_monotonic_increasing
    assert lagged_pdf[series.BLOCK].value_counts().max() <= 2 * 2000
    assert list(lagged_pdf.lag_1[1:]) == list(range(50_000))


def test_episodes_are_merged_across_blocks(rows, timelines):
    expected = []
    for site, timeline in timelines.items():
        episode = None
        for timestamp, volume in timeline:
            if volume < 15:
                episode = None
            elif episode and timestamp - episode[2] <= HOUR:
                episode[2:] = timestamp, max(episode[3], volume), episode[4] + 1
            else:
                expected.append(episode := [site, timestamp, timestamp, volume, 1])
    episodes_df = find_episodes(
        rows, col("traffic_volume") >= 15, {"records": count("*")}
    )
    assert_same_rows(episodes_df, map(tuple, expected))


def test_missing_hours_are_filled_across_blocks(spark):
    last_hour = 2 * HOURS_PER_BLOCK + 5
    observed_df = spark.createDataFrame(
        [("A", 0), ("A", last_hour)], "location_id string, hour_number long"
    )
    expected = [
        ("A", datetime(1970, 1, 1) + HOUR * n, 0 < n < last_hour)
        for n in range(last_hour + 1)
    ]
    assert_same_rows(fill_missing_hours(observed_df), expected)


def test_rows_are_numbered_across_range_partitions(spark):
    input_df = spark.range(1000).select((col("id") % 3).alias("group"), "id")
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(input_df, "group", [desc("id")])
    assert_same_rows(numbered_df, [(n % 3, n, (999 - n) // 3 + 1) for n in range(1000)])


@pytest.mark.parametrize("hot_key", [0, None])
def test_shuffle_join_spreads_duplicate_hot_key_rows_across_partitions(spark, hot_key):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 3000, 1, 30).select(join_key)
    lookup_df = spark.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_rows = collect_tuples(
            join_lookup(skewed_df, lookup_df, "key").withColumn(
                "task", spark_partition_id()
            )
        )
    keys = [hot_key if n % 3 == 0 else n for n in range(3000)]
    expected = [(key, None if key is None or key % 2 else -key) for key in keys]
    assert Counter(row[:2] for row in joined_rows) == Counter(expected)
    assert max(Counter(row[2] for row in joined_rows).values()) < 3000 / 5
