"""Text normalization, tokenization and parsing of semicolon-delimited lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
)

LETTERS = r"\p{L}+"
LETTERS_AND_DIGITS = r"[\p{L}\p{Nd}]+"


def is_non_empty(col_name: str) -> Column:
    """Return a filter condition for rows where the column is neither null nor empty."""
    return col(col_name) != ""


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(text))


def distinct_words(text: Column | str, pattern: str = LETTERS) -> Column:
    """Return the distinct matches of `pattern` in the lowercased text, in order of appearance."""
    return array_distinct(regexp_extract_all(lower(text), lit(pattern), 0))


def list_entries(text: Column | str) -> Column:
    """Return the distinct non-empty entries of a `;`-delimited list, trimmed and lowercased."""
    return distinct_words(text, "[^; ]++(?: ++[^; ]++)*+")


def first_entry(text: Column | str) -> Column:
    """Return the text before the first `;`, without normalizing it."""
    return substring_index(text, ";", 1)


def contains_phrase(
    lowercase_text: Column | str, lowercase_phrase: Column | str
) -> Column:
    """Return whether the text contains the literal phrase with no adjacent letter on either side.

    Both inputs get boundary markers: 'S' where a phrase may start and 'E' where one may end. Neither
    occurs in lowercase text, so a substring check is enough and no regex is compiled per row.
    """

    def mark_boundaries(value: Column | str) -> Column:
        return concat(lit("S"), regexp_replace(value, r"\P{L}", "E$0S"), lit("E"))

    return contains(mark_boundaries(lowercase_text), mark_boundaries(lowercase_phrase))


def sql_literal(text: str | None) -> str:
    """Return SQL for a string literal, hex-encoded to prevent SQL injection."""
    value = "NULL" if text is None else f"X'{text.encode().hex()}'"
    return f"cast({value} AS string)"
