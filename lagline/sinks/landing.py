"""Landing zone for each feed's raw records, partitioned by run date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_string,
    lit,
    octet_length,
)

from lagline.operators.execution import estimate_rows_per_partition
from lagline.schemas import (
    OUTBREAK_COLUMNS,
    OUTBREAK_HEADERS,
    RECALL_COLUMNS,
    string_schema,
)
from lagline.sinks.dated import DatePartitionedStore
from lagline.sinks.warehouse import Warehouse

_POSITION_COLUMNS = ("fetch_id", "page_offset", "record_index")

# Standard CSV that round-trips every value, including surrounding whitespace, quotes and newlines.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class LandingZone:
    """Stores recalls as JSON Lines and outbreaks as CSV, and quarantines malformed input."""

    def __init__(self, warehouse: Warehouse):
        spark, folder = warehouse.spark, warehouse.folder
        self.recalls = DatePartitionedStore(spark, folder("landing", "recalls"), "text")
        self.outbreaks = DatePartitionedStore(
            spark, folder("landing", "outbreaks"), "csv", **_CSV_OPTIONS
        )
        self.rejected_recall_files = DatePartitionedStore(
            spark, folder("rejected", "recall_files")
        )
        self.rejected_outbreaks = DatePartitionedStore(
            spark, folder("rejected", "outbreak_records")
        )

    def land_recalls(self, records_df: DataFrame, run_dates: Sequence[date]) -> None:
        """Write each full JSON `record` and its position in the fetch as one line.

        Unlike a single large array, JSON Lines is splittable and can be read in parallel.
        """
        prefix_format = (
            "{" + "".join(f'"{name}":%s,' for name in _POSITION_COLUMNS) + '"record":'
        )
        line = concat(
            format_string(prefix_format, *_POSITION_COLUMNS), "record", lit("}")
        )
        self.recalls.write(
            records_df.select("run_date", line.alias("value")), run_dates
        )

    def read_recalls(self, run_dates: Sequence[date]) -> DataFrame:
        """Read the run date, position and recall columns of the landed records."""
        position_ddl = ", ".join(f"{name} bigint" for name in _POSITION_COLUMNS)
        schema = f"{position_ddl}, record struct<{string_schema(RECALL_COLUMNS)}>"
        records_df = self.recalls.read(schema, run_dates, "json")
        return records_df.select("run_date", *_POSITION_COLUMNS, "record.*")

    def land_outbreaks(self, records_df: DataFrame, run_dates: Sequence[date]) -> None:
        """Write the outbreak columns using the original export headers.

        Values may contain newlines, so the files are not splittable. An extra pass therefore
        measures record sizes to cap the rows per file and keep files small.
        Sizes are measured per run date, since each file belongs to a single partition.
        """
        row_text = array_join(array(*OUTBREAK_COLUMNS), '","', "")
        rows_per_file = estimate_rows_per_partition(
            records_df, octet_length(row_text) + len('""\n'), "run_date"
        )
        output_df = records_df.select("run_date", *OUTBREAK_COLUMNS).toDF(
            "run_date", *OUTBREAK_HEADERS
        )
        self.outbreaks.write(output_df, run_dates, maxRecordsPerFile=rows_per_file)

    def read_outbreaks(self, run_dates: Sequence[date]) -> DataFrame:
        """Read the run date and outbreak columns of the landed records."""
        records_df = self.outbreaks.read(string_schema(OUTBREAK_HEADERS), run_dates)
        return records_df.toDF("run_date", *OUTBREAK_COLUMNS)
