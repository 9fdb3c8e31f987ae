"""Shared support for streaming jobs: file sources over the input tables, and checkpointing.

A job processes all available input and then stops, so it can be scheduled at any frequency. When
restarted with the same warehouse, it resumes from its checkpoint. No job sets a watermark, because
reports can arrive years late and must not be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lagline.operators.execution import session_settings
from lagline.plans.feeds import Feeds
from lagline.schemas import INPUT_SCHEMAS
from lagline.sinks.filesystem import Folder, escape_glob
from lagline.sinks.warehouse import Warehouse

# State grows with the number of recalls, so it must stay off-heap. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A named streaming job that stores its checkpoint and tables in `<warehouse>/streams/<name>`."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        files_per_batch: int | None,
    ):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self._root = Warehouse(spark, warehouse_dir).folder("streams", name)
        self._options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def folder(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self._root}/{name}"

    def read(self, table: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        source = Folder(self.spark, f"{self.feeds.data_dir}/{table}.parquet")
        if not source.exists():
            raise FileNotFoundError(
                f"{self.feeds.data_dir} has no {table}.parquet. A stream reads a folder to which "
                "files are added; the tables of a warehouse are replaced whole, and can't serve."
            )
        # The file source accepts a single file only as a glob pattern.
        pattern = f"{escape_glob(self.feeds.data_dir)}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).options(
            **self._options
        )
        # By default, a file is ignored if it is a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(pattern if source.is_file() else source.path)

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `process_batch` with each micro-batch and its id until all input is consumed.

        `process_batch` must be idempotent, as the last batch may be replayed after a restart.
        """
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.folder("checkpoint"))
            .trigger(availableNow=True)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_SETTINGS.items()
        }
        with session_settings(self.spark, settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
