"""Jobs that score logged prediction requests and recalibrate the rule-based predictor."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.models.calibration import calibrate
from roadflow.models.profile import predict_from_profile
from roadflow.models.volume_forest import VolumeForest, usable_readings
from roadflow.operators import enrich
from roadflow.operators.metrics import PREDICTION
from roadflow.plans.inputs import load_readings_as_requests, load_readings_with_weather
from roadflow.sources.requests import REQUEST_FIELDS, parse_requests
from roadflow.sources.results import (
    resolve_output_folder,
    report_metrics,
    write_report,
    write_table,
)
from roadflow.sources.storage import materialize
from roadflow.sources.tables import read_table


def predict_requests_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each distinct request and score the valid ones with the rule-based predictor.

    Missing fields default to 08:00, Tuesday and clear weather. An invalid request produces a row of
    nulls and never fails the job.
    """
    responses_df = predict_from_profile(
        parse_requests(
            read_table(spark, data_dir, "prediction_requests").drop("requested_at")
        ),
        read_table(spark, data_dir, "base_volumes"),
        read_table(spark, data_dir, "weather_factors"),
    )
    return write_table(
        responses_df.drop("payload"),
        resolve_output_folder(spark, output_dir),
        "answers",
    )


def forest_request_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid request with a random forest trained on the readings.

    Unlike the hand-tuned rule-based predictor, the forest learns from the observed traffic for
    each hour, day and weather category.
    """
    readings_df = usable_readings(
        load_readings_as_requests(spark, data_dir), REQUEST_FIELDS
    )
    train_df = materialize(readings_df, "examples")
    forest = VolumeForest.fit(train_df, ["hour", "day"], {"weather": "weather_idx"})
    requests_df = parse_requests(read_table(spark, data_dir, "prediction_requests"))
    scored_df = forest.predict(
        requests_df.filter("is_valid").select("request_id", *REQUEST_FIELDS)
    )
    responses_df = enrich.with_volume_band(scored_df, PREDICTION)
    return write_table(
        responses_df, resolve_output_folder(spark, output_dir), "forest_answers"
    )


def calibrate_predictor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the hourly base volumes and the weekend and weather factors, and report convergence."""
    folder = resolve_output_folder(spark, output_dir)
    readings_df = enrich.with_calendar(load_readings_with_weather(spark, data_dir))
    calibration = calibrate(enrich.with_time_flags(readings_df))
    metrics = {"converged": calibration.converged, "steps": calibration.steps}
    report_metrics(spark, folder, "calibration_fit", metrics)
    return write_report(calibration.values, folder, "calibration")
