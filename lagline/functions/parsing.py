"""Parsing of raw strings into typed values.

These functions take and return SQL expression strings, so DataFrames, streams and catalog views
share one definition. Unparseable input yields null whether or not ANSI mode is enabled.
"""


def compact_date(text: str) -> str:
    """Parse a yyyyMMdd date; null unless it has exactly eight digits and is a valid date."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return rf"CASE WHEN {text} RLIKE r'^(?!0000)[0-9]{{8}}\z' THEN try_cast({iso_date} AS date) END"


def parse_rounded_integer(text: str) -> str:
    """Parse a decimal number and round half away from zero, so both '3.0' and '2.5' yield 3.

    Exports contain counts like '3.0', which a direct integer cast would turn into null. Only the
    rare values that need rounding up use the slower decimal cast.
    """
    integer_pattern = "^ *+[+-]?+[0-9]{1,9}+"
    end_pattern = r" *+\z"
    return (
        rf"CASE WHEN {text} RLIKE r'{integer_pattern}(?:\.[0-4][0-9]*+)?+{end_pattern}' "
        f"THEN bigint(substring_index({text}, '.', 1)) "
        rf"WHEN {text} RLIKE r'{integer_pattern}\.[0-9]++{end_pattern}' "
        f"THEN bigint(cast({text} AS decimal(10, 0))) END"
    )


def is_year(number: str) -> str:
    """Return a SQL predicate that checks for a four-digit year."""
    return f"({number} BETWEEN 1000 AND 9999)"


def is_month(number: str) -> str:
    """Return a SQL predicate that checks for a valid month number."""
    return f"({number} BETWEEN 1 AND 12)"


def first_of_month(year: str, month: str) -> str:
    """Build the month start date from a year and month; null unless both are in range."""
    return f"CASE WHEN {is_year(year)} AND {is_month(month)} THEN make_date({year}, {month}, 1) END"
