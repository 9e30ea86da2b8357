"""Stream that updates the congestion heatmap as CSV export files arrive."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.reports import heatmap_cells
from roadflow.schemas import DATASET_SCHEMA
from roadflow.sources.export import loaded_rows, parse_export
from roadflow.sources.lines import restore_files, stream_lines
from roadflow.sources.storage import child, create_empty_df
from roadflow.sources.stored_table import StoredTable
from roadflow.streaming.feed import InboxStream


class ExportHeatmap(InboxStream):
    """A streaming aggregation with one state row per heatmap cell. Malformed lines are dropped."""

    source = "export_lines"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = heatmap_cells(create_empty_df(spark, DATASET_SCHEMA)).schema
        self.heatmap = StoredTable(spark, child(folder, "live_heatmap"), schema)

    def read(self, inbox: str) -> DataFrame:
        return heatmap_cells(loaded_rows(parse_export(stream_lines(self.spark, inbox))))

    def land(self, delivery_df: DataFrame, inbox: str, name: str) -> None:
        restore_files(delivery_df, inbox, name)

    def apply(self, batch_df: DataFrame) -> None:
        self.heatmap.replace(batch_df)

    def result(self) -> DataFrame:
        return self.heatmap.read()
