"""Split JSON arrays and CSV files of any size at record boundaries into small, standalone parts.

Spark reads a file in parallel only if it can split at every occurrence of a separator. Here that
is a closing brace or a newline, which can also appear inside a value. The pieces are therefore
grouped into *blocks*, and a running count of quotes and brackets identifies the blocks that end at
a record boundary. The others are merged with the next block. Only the counts pass through a window.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lead,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
)

from lagline.functions.csv_text import csv_header
from lagline.operators.execution import materialize_lookup, materialize
from lagline.sinks.filesystem import escape_glob

PIECES_PER_BLOCK = 256

# Writer options for blocks and parts. A task reads Parquet in batches of thousands of rows,
# regardless of row size, so rows per file must be capped to keep its memory use bounded.
SMALL_FILE_OPTIONS = {"maxRecordsPerFile": 128}


def _block_order_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("block")


def _count_occurrences(text: Column, characters: str) -> Column:
    """Count the given ASCII characters. Unlike `translate`, `replace` avoids decoding the text."""
    return octet_length(text) - octet_length(
        reduce(replace, map(lit, characters), text)
    )


def _concat_ordered(order_col: str, text: str, separator: str = "") -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text)))[text], separator
    )


def _read_blocks(
    spark: SparkSession, paths: Sequence[str], separator: str, size: int
) -> DataFrame:
    """Read about `size` separator-terminated pieces into `text` for each `file` and `block`."""
    pieces_df = spark.read.text(
        [*map(escape_glob, paths)], lineSep=separator
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value",
    )
    # Jitter the block boundaries so they can't all fall inside uniformly structured records.
    block_id_sql = (
        f"place div {size} + int(place % {size} > pmod(hash(place div {size}), {size}))"
    )
    text = concat(_concat_ordered("place", "value", separator), lit(separator)).alias(
        "text"
    )
    return pieces_df.groupBy(
        "file", "file_size", expr(f"(split, {block_id_sql}) AS block")
    ).agg(text)


def _merge_blocks_into_parts(
    blocks_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Concatenate block `text` by `file` and `part`, closing a part at each `ends_record` block."""
    boundary_flag = col("ends_record").cast("int")
    part_ids_df = boundaries_df.select(
        "file",
        "block",
        (F.sum(boundary_flag).over(_block_order_window()) - boundary_flag).alias(
            "part"
        ),
        lead("block").over(_block_order_window()).isNull().alias("is_last"),
    )
    grouped = blocks_df.join(
        materialize_lookup(part_ids_df), ["file", "block"]
    ).groupBy("file", "part")
    return grouped.agg(
        _concat_ordered("block", "text").alias("text"),
        F.max("is_last").alias("is_last"),
    )


def read_json_arrays(
    spark: SparkSession, paths: Sequence[str], pieces_per_block: int = PIECES_PER_BLOCK
) -> DataFrame:
    """Return a JSON array in `content` for each `file` and `part`; null elements may be added.

    All parts of a file are valid JSON arrays if and only if the file itself is one.
    """
    without_escapes = regexp_replace("text", r"(?s)\\.", "")

    def get_depth_delta(prefix: str) -> Column:
        without_strings = regexp_replace(
            concat(lit(prefix), without_escapes), r'"[^"]*+"?', ""
        )
        return _count_occurrences(without_strings, "{[") - _count_occurrences(
            without_strings, "}]"
        )

    count_cols = {
        "quotes": _count_occurrences(without_escapes, '"'),
        "from_outside": get_depth_delta(""),
        "from_inside": get_depth_delta('"'),
        "bytes": octet_length("text"),
    }
    blocks_df = _read_blocks(spark, paths, "}", pieces_per_block).withColumns(
        count_cols
    )
    blocks_df = materialize(blocks_df, **SMALL_FILE_OPTIONS)
    depth_delta = expr("if((all_quotes - quotes) % 2 = 0, from_outside, from_inside)")
    boundaries_df = blocks_df.withColumn(
        "all_quotes", F.sum("quotes").over(_block_order_window())
    ).withColumn(
        "ends_record",
        (F.sum(depth_delta).over(_block_order_window()) == 1)
        & (col("all_quotes") % 2 == 0),
    )
    # The reader strips the 3-byte BOM and doesn't report whether the file ended with a brace.
    trailing_brace_df = blocks_df.groupBy("file").agg(
        expr("max(file_size) - sum(bytes) IN (0, 3) AS braced")
    )
    terminated_sql = (
        "if(is_last, left(text, length(text) - int(NOT braced)), text || ']')"
    )
    content_sql = (
        f"make_valid_utf8(if(part = 0, '', '[null') || {terminated_sql}) AS content"
    )
    parts_df = _merge_blocks_into_parts(blocks_df, boundaries_df).join(
        materialize_lookup(trailing_brace_df), "file"
    )
    return parts_df.selectExpr("file", "part", content_sql)


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    pieces_per_block: int = 8 * PIECES_PER_BLOCK,
) -> DataFrame:
    """Return CSV `content`, with header, for each `file` and `part`. Quotes must be balanced."""
    quote_count = _count_occurrences(col("text"), '"')
    blocks_df = _read_blocks(spark, paths, "\n", pieces_per_block).withColumn(
        "quotes", quote_count
    )
    blocks_df = materialize(blocks_df, **SMALL_FILE_OPTIONS)
    boundaries_df = blocks_df.withColumn(
        "ends_record", F.sum("quotes").over(_block_order_window()) % 2 == 0
    )
    parts_df = _merge_blocks_into_parts(blocks_df, boundaries_df).withColumn(
        "line", csv_header(col("text"))
    )
    parts_df = materialize(parts_df, **SMALL_FILE_OPTIONS)
    headers_df = (
        parts_df.filter("line <> ''")
        .groupBy("file")
        .agg(expr("min((part, line)) AS header"))
    )
    content_sql = r"make_valid_utf8(if(part > header.part, header.line || '\n', '') || text) AS content"
    return parts_df.join(materialize_lookup(headers_df), "file", "left").selectExpr(
        "file", "part", content_sql
    )
