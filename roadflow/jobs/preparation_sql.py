"""DuckDB reference SQL for the scaling job."""

from roadflow.plans.inputs_sql import SPLIT_SERIES


def _minmax_scale_sql(column: str) -> str:
    train_min, train_max = (
        f"{agg_func}({column}::DOUBLE) FILTER (split = 'train') OVER (PARTITION BY location_id)"
        for agg_func in ("min", "max")
    )
    return (
        f"({column} - {train_min}) / coalesce(nullif({train_max} - {train_min}, 0), 1)"
    )


MINMAX_SCALE = f"""
SELECT location_id, datetime, split, {_minmax_scale_sql("traffic_volume")} AS scaled_volume,
    {_minmax_scale_sql("temp_celsius")} AS scaled_temp, {_minmax_scale_sql("rain_1h")} AS scaled_rain
FROM {SPLIT_SERIES}"""
