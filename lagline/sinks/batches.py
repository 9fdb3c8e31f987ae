"""An append-only table sink for streaming micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit


class BatchTable:
    """Parquet table partitioned as `<split_by>=<value>/batch=<id>`, for idempotent batch writes."""

    def __init__(self, spark: SparkSession, path: str, split_by: str):
        self._spark = spark
        self._path = path
        self._split_by = split_by

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a replayed batch overwrites its own partitions."""
        (
            batch_df.withColumn("batch", lit(batch_id))
            .write.partitionBy(self._split_by, "batch")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._path, mode="overwrite")
        )

    def read(self, schema: str, before_batch_id: int | None = None) -> DataFrame:
        """Read the columns in `schema` from all batches, or only those before `before_batch_id`."""
        df = self._spark.read.schema(f"{schema}, batch bigint").parquet(self._path)
        if before_batch_id is not None:
            df = df.filter(col("batch") < before_batch_id)
        return df.drop("batch")
