"""Parsing of CSV documents stored in a string column.

Spark's CSV reader maps cells to columns by position, using one schema for all files. Each export
has its own header, so exports are parsed here instead. The patterns use possessive quantifiers:
they run in linear time and do not grow the stack, regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_CELL = _QUOTED + r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_RECORD_WITHOUT_QUOTES = r'[^"\r\n]*+(?=\r?\n)'
_NEXT_RECORD = (
    rf"(?!\A{_BYTE_ORDER_MARK}|\r?\n|\z)(?:{_RECORD_WITHOUT_QUOTES}|{_RECORD})"
)


def csv_records(document: Column) -> Column:
    """Split a document into raw records, including the header. Skip blank lines and any BOM."""
    return regexp_extract_all(document, lit(_NEXT_RECORD), 0)


def csv_header(document: Column) -> Column:
    """Return the first record of `csv_records`, or an empty string if there is none."""
    return regexp_extract(document, _NEXT_RECORD, 0)


def csv_cells(record: Column) -> Column:
    """Split a record into cell values, stripping outer quotes and unescaping doubled quotes."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    unquoted = transform(raw_cells, _unquoted)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquoted(cell: Column) -> Column:
    unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unescaped).otherwise(cell)
