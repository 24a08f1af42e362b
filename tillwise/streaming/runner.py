"""Read an input table as a stream and process its micro-batches with a foreachBatch sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.schema import Table
from tillwise.sources.tables import stream_table
from tillwise.workspace import resolve_output_folder, scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a file stream.

    If ``poll_seconds`` is set, the stream keeps polling for new files. Otherwise it stops after
    processing all available files.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A named streaming job with its checkpoint and tables in ``<output_dir>/streams/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        pace: TriggerConfig,
    ):
        self._spark, self._pace = spark, pace
        self.folder = f"{resolve_output_folder(spark, output_dir)}/streams/{name}"

    def read(self, data_dir: str, table: Table) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(self._spark, data_dir, table, self._pace.files_per_batch)

    def run(
        self,
        rows: DataFrame,
        sink: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> None:
        """Call ``sink`` on each micro-batch. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(self._spark):
                sink(batch_df)

        interval = self._pace.poll_seconds
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": f"{interval} seconds"}
        )
        query = (
            rows.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
