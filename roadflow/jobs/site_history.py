"""Build per-site history from the site reports and anomaly counts stored by past runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    month,
    year,
)

from roadflow.jobs.anomaly_model import RESULTS
from roadflow.operators import enrich, reports
from roadflow.operators.ranking import POSITION, with_row_number
from roadflow.plans.inputs import load_flagged_series
from roadflow.schemas import SITE, TIME
from roadflow.sources.documents import (
    SITE_REPORT,
    current_files,
    read_runs,
    read_site_reports,
)
from roadflow.sources.results import resolve_output_folder, result_writer
from roadflow.sources.storage import child, materialize
from roadflow.sources.tables import read_table

RUN = "run_id"
SITE_COLUMNS = (SITE, "location_name")


def publish_monthly_runs(
    flagged_readings: DataFrame, sites: DataFrame, output_dir: str
) -> str:
    """Publish each calendar month's site report and anomaly count as a run, in a single write.

    Run IDs have the format YYYYMM, e.g. 202103. Returns the directory containing the runs.
    """
    enriched = enrich.with_utilisation(enrich.with_sites(flagged_readings, sites))
    run_id = (100 * year(TIME) + month(TIME)).alias(RUN)
    aggregates = (*reports.site_aggregates(), count_if("is_anomaly").alias("anomalies"))
    monthly = materialize(
        enriched.groupBy(run_id, *SITE_COLUMNS).agg(*aggregates), "months"
    )
    results = {
        SITE_REPORT: monthly.drop("anomalies"),
        RESULTS: monthly.groupBy(RUN).agg(F.sum("anomalies").alias("anomalies")),
    }
    combined = reports.union_reports(
        [df.withColumn("result", lit(name)) for name, df in results.items()]
    )
    ordered = combined.orderBy(RUN, "result", *_traffic_rank_order())
    runs_dir = child(output_dir, "monthly_runs")
    result_writer(ordered).partitionBy(RUN, "result").json(
        runs_dir, ignoreNullFields=True
    )
    return runs_dir


def _traffic_rank_order() -> list[Column]:
    return [desc_nulls_last("avg_traffic"), *map(asc_nulls_last, SITE_COLUMNS)]


def site_history(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Return each run's sites with their traffic rank, their average traffic in the previous run
    that included them, and the run's anomaly count. Runs without a valid site report are omitted,
    and a missing anomaly count is null."""
    counts = current_files(read_runs(spark, runs_dir), RESULTS)
    counts = counts.select(RUN, col(RESULTS)["anomalies"].alias("run_anomalies"))
    site_reports = materialize(read_site_reports(spark, runs_dir), "site-reports")
    metric_cols = [
        name for name in site_reports.columns if name not in (RUN, *SITE_COLUMNS)
    ]
    prev_avg = lag("avg_traffic").over(Window.partitionBy(SITE).orderBy(RUN, POSITION))
    return (
        with_row_number(site_reports, RUN, _traffic_rank_order())
        .withColumn(POSITION, (col(POSITION) - 1).cast("int"))
        .select(
            RUN,
            *SITE_COLUMNS,
            POSITION,
            *metric_cols,
            prev_avg.alias("previous_avg_traffic")
        )
        .join(counts, RUN, "left")
    )


def stored_site_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Build every site's history from the site reports and anomaly counts stored by past runs.

    If ``runs_dir`` is omitted, first backfill one run per month from the readings.
    """
    if runs_dir is None:
        flagged = load_flagged_series(
            spark, data_dir, optional=["avg_speed_kmh", "incident_flag"]
        )
        sites = read_table(spark, data_dir, "sites").select(*SITE_COLUMNS, "lanes")
        runs_dir = publish_monthly_runs(
            flagged, sites, resolve_output_folder(spark, output_dir)
        )
    return site_history(spark, runs_dir)
