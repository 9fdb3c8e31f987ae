"""Data profiling for the raw feeds: column statistics and JSON schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lagline.functions.json_text import json_skeleton
from lagline.operators.grouping import union_by_name
from lagline.schemas import OUTBREAK_COLUMNS, RECALL_COLUMNS
from lagline.sources.recall_files import extract_json_records
from lagline.sources.tables import read_table


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics for each string column from value counts taken in a single scan."""
    stack_args = ", ".join(f"{index}, {name}" for index, name in enumerate(columns))
    value_counts = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (place, value)")
        .groupBy("place", "value")
        .agg(count("*").alias("n"))
    )
    zero_counts = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS place", "0L AS n"
    )
    quoted_names = ", ".join(f"'{name}'" for name in columns)
    return (
        union_by_name(value_counts, zero_counts)
        .groupBy("place")
        .agg(
            expr(f"array({quoted_names})[place] AS column_name"),
            expr("sum(n) AS row_count"),
            expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            expr("sum(if(value = '', n, 0)) AS empty_count"),
            expr("count(value) AS distinct_count"),
            expr("bigint(max(length(value))) AS max_length"),
            expr("min(if(value IS NULL, NULL, struct(-n, value))).value AS top_value"),
            expr("max(if(value IS NULL, 0, n)) AS top_count"),
        )
        .drop("place")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of both raw tables to help detect bad loads."""
    table_columns = {"raw_recalls": RECALL_COLUMNS, "raw_outbreaks": OUTBREAK_COLUMNS}
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name), columns)
        for name, columns in table_columns.items()
    }
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS table_name", "*")
            for name, df in profiles.items()
        )
    )


def count_json_field_types(records: DataFrame) -> DataFrame:
    """Count string, null, other and missing values per run date and top-level JSON field.

    Records are grouped by JSON structure first, so only a few need to be parsed. Each is also
    counted once under a null sentinel key. This gives the total record count per run date, and a
    row to explode into the expected fields so that those absent from every record still appear.
    """
    entries_expr = "map_entries(from_json(shape, 'map<string, variant>'))"
    kind_expr = """CASE WHEN key IS NULL THEN 'record'
                   WHEN is_variant_null(value) THEN 'null'
                   WHEN schema_of_variant(value) = 'STRING' THEN 'string'
                   ELSE 'other' END AS kind"""
    expected_fields = ", ".join(f"'{name}'" for name in RECALL_COLUMNS)
    name_expr = (
        f"explode(if(key IS NULL, array({expected_fields}), array(key))) AS member_name"
    )
    counts = (
        records.groupBy("run_date", json_skeleton(col("record")).alias("shape"))
        .count()
        .selectExpr("run_date", "count", f"inline(concat({entries_expr}, array(NULL)))")
        .selectExpr("run_date", "count", kind_expr, name_expr)
        .groupBy("run_date", "member_name")
        .pivot("kind", ["record", "string", "null", "other"])
        .sum("count")
        .fillna(0)
        .withColumn("records", F.max("record").over(Window.partitionBy("run_date")))
    )
    return counts.selectExpr(
        "run_date",
        "member_name",
        f"member_name IN ({expected_fields}) AS is_expected",
        "`string` AS string_values",
        "`null` AS null_values",
        "other AS other_values",
        "records - `string` - `null` - other AS missing_values",
    )


def recall_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON fields that are unexpected, missing or cast to string under the raw schema."""
    return count_json_field_types(
        extract_json_records(read_table(spark, data_dir, "recall_files"))
    )
