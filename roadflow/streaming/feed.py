"""Base class for streaming jobs that read an inbox directory and write to stored tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.schemas import TABLE_SCHEMAS
from roadflow.sources.deliveries import split_into_deliveries
from roadflow.sources.results import result_writer, write_table
from roadflow.sources.storage import child, is_write_complete, list_names, materialize
from roadflow.sources.tables import stream_table


class InboxStream(ABC):
    """A file stream from an inbox directory to the stored tables in an output directory.

    Spark's checkpoint tracks processed files, and an interrupted micro-batch is rerun on restart,
    so ``apply`` must be idempotent. Readings can arrive months late, so no stream uses a watermark.
    History is kept in time-partitioned tables instead, and each micro-batch reads only the days and
    keys that it affects.
    """

    # Name of the input table that this stream consumes.
    source = "readings"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, inbox: str) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return stream_table(self.spark, inbox, self.source)

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def start(self, inbox: str, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.read(inbox)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option(
                "checkpointLocation",
                child(self.folder, "checkpoints", type(self).__name__),
            )
            .trigger(**trigger)
            .start()
        )

    def land(self, delivery_df: DataFrame, inbox: str, name: str) -> None:
        """Write a delivery to the inbox in the upstream producer's file format."""
        result_writer(delivery_df).parquet(child(inbox, name))

    def replay(self, history: DataFrame) -> DataFrame:
        """Backfill history through the stream, restarting from the checkpoint for each delivery.

        Each delivery's message IDs are recorded in a manifest before its data is written. A later
        replay into the same directory can then complete an interrupted delivery and send only the
        new messages.
        """
        inbox, manifest_dir = (
            child(self.folder, subdir, type(self).__name__)
            for subdir in ("replayed", "noted")
        )
        id_column = TABLE_SCHEMAS[self.source].names[0]
        manifests = [
            n
            for n in list_names(self.spark, manifest_dir)
            if is_write_complete(self.spark, child(manifest_dir, n))
        ]

        def read_manifest_ids(*names: str) -> DataFrame:
            return self.spark.read.schema(f"{id_column} long").parquet(
                *[child(manifest_dir, n) for n in names]
            )

        for name in manifests:
            if not is_write_complete(self.spark, child(inbox, name)):
                self.land(
                    history.join(read_manifest_ids(name), id_column, "semi"),
                    inbox,
                    name,
                )
        new_df = (
            materialize(
                history.join(read_manifest_ids(*manifests), id_column, "anti"), "fresh"
            )
            if manifests
            else history
        )
        for index, delivery_df in enumerate(
            split_into_deliveries(new_df, self.source), start=len(manifests)
        ):
            write_table(
                delivery_df.select(id_column), manifest_dir, f"delivery-{index}"
            )
            self.land(delivery_df, inbox, f"delivery-{index}")
            self.start(inbox).awaitTermination()
        return self.result()
