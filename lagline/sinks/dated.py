"""Storage partitioned by run date, where a rerun overwrites only the partitions it writes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lagline.sinks.filesystem import Folder

_COMPLETION_MARKER = "_COMPLETE"


class MissingSnapshotError(LookupError):
    """Raised when no snapshot exists for a requested run date."""


class DatePartitionedStore:
    """Partitions at `<path>/run_date=<date>` in one format; `options` apply to reads and writes."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet", **options
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = options

    def has(self, run_date: date) -> bool:
        """Return whether the partition has a completion marker; it may still be empty."""
        return bool(self._folder(run_date).names(_COMPLETION_MARKER))

    def run_dates(self) -> list[date]:
        """Return the run dates of all complete partitions in ascending order."""
        names = Folder(self.spark, self.path).names("run_date=*")
        return sorted(
            filter(self.has, (date.fromisoformat(name[-10:]) for name in names))
        )

    def write(self, df: DataFrame, run_dates: Sequence[date], **options) -> None:
        """Overwrite the partitions for `run_dates` with `df`, which must contain no other dates.

        `options` apply to this write only.
        """
        folders = [self._folder(run_date) for run_date in run_dates]
        if len(folders) == 1:
            self._writer(df.drop("run_date")).save(folders[0].path, **options)
        elif folders:
            existing_files = [folder.names("part-*") for folder in folders]
            writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("run_date").save(self.path, **options)
            for folder, old_files in zip(folders, existing_files):
                # Dynamic partition overwrite skips dates with no rows, leaving stale files behind.
                if folder.names("part-*") == old_files:
                    self._writer(df.drop("run_date").limit(0)).save(folder.path)
        for folder in folders:
            folder.touch(_COMPLETION_MARKER)

    def read(
        self, schema: str, run_dates: Sequence[date], file_format: str = ""
    ) -> DataFrame:
        """Read `run_date` and the `schema` columns from the requested partitions only."""
        for run_date in run_dates:
            if not self.has(run_date):
                raise MissingSnapshotError(
                    f"{self.path} holds no snapshot of {run_date}"
                )
        reader = self.spark.read.format(file_format or self._format).options(
            **self._options
        )
        reader = reader.schema(f"{schema}, run_date date")
        if run_dates:
            reader = reader.option("basePath", self.path)
        df = reader.load([self._folder(run_date).path for run_date in run_dates])
        return df.select("run_date", *df.columns[:-1])

    def _folder(self, run_date: date) -> Folder:
        return Folder(self.spark, f"{self.path}/run_date={run_date.isoformat()}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self._format).options(**self._options).mode("overwrite")
