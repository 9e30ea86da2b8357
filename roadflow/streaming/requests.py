"""Stream that scores forecast requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from roadflow.models.profile import predict_from_profile
from roadflow.operators.metrics import PREDICTION
from roadflow.operators.upserts import append_new
from roadflow.schemas import PREDICTION_REQUESTS_SCHEMA
from roadflow.sources.requests import parse_requests
from roadflow.sources.storage import cached, child, create_empty_df
from roadflow.sources.stored_table import Rollup, StoredTable
from roadflow.streaming.feed import InboxStream

INVALID = "Invalid"
REQUESTED_AT = "requested_at"


def _build_daily_rollup(scored_requests: StoredTable, folder: str) -> Rollup:
    group_keys = {
        "request_date": col(REQUESTED_AT).cast("date"),
        "outcome": when(col("is_valid"), col("congestion")).otherwise(INVALID),
    }
    aggregations = [
        count("*").alias("requests"),
        avg(PREDICTION).alias("avg_prediction"),
    ]
    return Rollup(scored_requests, folder, group_keys, aggregations, "request_date")


class RequestScoring(InboxStream):
    """Stores one result per request, quarantines invalid requests and maintains a daily rollup."""

    source = "prediction_requests"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base_volumes: DataFrame,
        weather_factors: DataFrame,
    ):
        super().__init__(spark, folder)
        self.base_volumes = base_volumes
        self.factors = weather_factors
        scored_schema = (
            self._answer(create_empty_df(spark, PREDICTION_REQUESTS_SCHEMA))
            .drop("payload")
            .schema
        )
        self.answers = StoredTable(
            spark, child(folder, "request_answers"), scored_schema, REQUESTED_AT
        )
        self.invalid = StoredTable(
            spark,
            child(folder, "invalid_requests"),
            PREDICTION_REQUESTS_SCHEMA,
            REQUESTED_AT,
        )
        self.tally = _build_daily_rollup(self.answers, child(folder, "daily_tally"))

    def _answer(self, requests_df: DataFrame) -> DataFrame:
        return predict_from_profile(
            parse_requests(requests_df), self.base_volumes, self.factors
        )

    def apply(self, batch_df: DataFrame) -> None:
        with cached(self._answer(batch_df)) as scored_df:
            append_new(self.invalid, scored_df.filter(~col("is_valid")), "request_id")
            self.tally.refresh(
                scored_df, append_new(self.answers, scored_df, "request_id")
            )

    def result(self) -> DataFrame:
        return self.tally.read()
