"""Regression metrics, all computed in a single pass over the predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from roadflow.operators.series import drop_incomplete
from roadflow.schemas import SITE, TIME, VOLUME

PREDICTION = "prediction"
METRIC_NAMES = ("rmse", "mae", "r2")

# Columns that every forecaster returns for a test row, ahead of the prediction column.
FORECAST_COLUMNS = (SITE, TIME, VOLUME, "n_train")


def error_aggregates(
    label_col: str = VOLUME, prediction_col: str = PREDICTION
) -> dict[str, Column]:
    """Return named error aggregates for non-null inputs. ``r2`` is null if the label is constant."""
    error = col(prediction_col).cast("double") - col(label_col)
    mse = avg(error * error)
    has_variance = F.min(label_col) < F.max(label_col)
    return {
        "n": count(error),
        "label_std": stddev_pop(label_col),
        "bias": avg(error),
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(has_variance, 1 - try_divide(mse, var_pop(label_col))),
    }


def regression_metrics(
    df: DataFrame,
    label_col: str = VOLUME,
    prediction_col: str = PREDICTION,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae``, ``r2`` and ``extra`` aggregates, overall or per group."""
    metrics = error_aggregates(label_col, prediction_col)
    valid_df = drop_incomplete(df, [label_col, prediction_col])
    return valid_df.groupBy(*by).agg(
        *[metrics[n].alias(n) for n in ("n", *METRIC_NAMES)], *extra
    )


def collect_overall_metrics(df: DataFrame) -> dict[str, float | None]:
    """Collect the overall RMSE, MAE and R2 of volume predictions into a dict for reporting."""
    return regression_metrics(df).select(*METRIC_NAMES).first().asDict()


def compare_models(
    df: DataFrame,
    models: Sequence[str],
    label_col: str = VOLUME,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of metrics for each prediction column in ``models``, overall or per group.

    Only rows with a prediction from every model are evaluated, so the metrics are comparable.
    """

    def build_metrics_struct(model: str) -> Column:
        metrics = error_aggregates(label_col, model)
        metric_cols = [
            metrics[name].alias(name) for name in ("n", "label_std", *METRIC_NAMES)
        ]
        return struct(lit(model).alias("model"), *metric_cols)

    valid_df = drop_incomplete(df, [label_col, *models])
    metrics_df = valid_df.groupBy(*by).agg(
        array(*map(build_metrics_struct, models)).alias("scores")
    )
    return metrics_df.select(*by, inline("scores"))
