"""Bronze layer: filter the raw feeds to food records, rename columns and cast types."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lagline.functions.parsing import (
    compact_date,
    first_of_month,
    parse_rounded_integer,
)
from lagline.operators.numbering import number_rows
from lagline.plans.lag_measures import count_outbreaks
from lagline.schemas import HARM_COLUMNS, MOST_SEVERE_CLASS, OUTBREAK_COLUMNS

RECALL_FILTER = "product_type = 'Food' AND recall_initiation_date <> ''"
OUTBREAK_FILTER = "primary_mode = 'Food' AND year IS NOT NULL AND etiology <> ''"
IS_HIGH_SEVERITY = f"classification <=> '{MOST_SEVERE_CLASS}'"

RECALL_DATE = "recall_initiation_date"
RECALL_DATES = (RECALL_DATE, "report_date", "center_classification_date")

_STAGED_RECALL_COLUMNS = (
    "recall_number",
    "status",
    "classification",
    "product_type",
    "product_description",
    "reason_for_recall",
    "recalling_firm",
    "city",
    "state",
    "country",
    "distribution_pattern",
    "voluntary_mandated",
    *(f"{compact_date(name)} AS {name}" for name in RECALL_DATES),
    f"bigint(year({compact_date(RECALL_DATE)})) AS recall_year",
    f"bigint(month({compact_date(RECALL_DATE)})) AS recall_month",
    f"{IS_HIGH_SEVERITY} AS is_high_severity",
)

# Staged outbreak column names, mapped to SQL expressions over the raw columns.
_ONSET_EXPRS = {
    "outbreak_year": parse_rounded_integer("year"),
    "outbreak_month": parse_rounded_integer("month"),
}
_REPORT_EXPRS = {
    "state": "state",
    "primary_mode": "primary_mode",
    "pathogen_raw": "etiology",
    "etiology_status": "etiology_status",
    "setting": "setting",
    "food_vehicle": "food_vehicle",
    "food_contaminated_ingredient": "food_contaminated_ingredient",
    "food_category": "ifsac_category",
    **{name: parse_rounded_integer(name) for name in HARM_COLUMNS},
}
_OUTBREAK_DATE_EXPR = (
    f"{first_of_month('outbreak_year', 'outbreak_month')} AS outbreak_date"
)

# IDs are ordered by these raw string columns. The rest break ties so that IDs are deterministic.
_ID_LEADING_COLUMNS = ("year", "month", "state", "etiology")
_ID_ORDER = (
    *_ID_LEADING_COLUMNS,
    *(name for name in OUTBREAK_COLUMNS if name not in _ID_LEADING_COLUMNS),
)


def clean_recalls(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return food recalls with parsed dates and a severity flag, then the raw columns in `keep`.

    Unparseable dates become null; their rows are not dropped.
    """
    return raw_df.filter(RECALL_FILTER).selectExpr(*_STAGED_RECALL_COLUMNS, *keep)


def parse_recall_date(raw_df: DataFrame) -> DataFrame:
    """Filter like `clean_recalls`, parsing only the initiation date; accepts a column subset."""
    return raw_df.filter(RECALL_FILTER).withColumn(
        RECALL_DATE, expr(compact_date(RECALL_DATE))
    )


def clean_recalls_query(source_table: str) -> str:
    """Return the view SQL equivalent to `clean_recalls` on `source_table`, plus `ingested_at`."""
    return f"SELECT {', '.join(_STAGED_RECALL_COLUMNS)}, ingested_at FROM {source_table} WHERE {RECALL_FILTER}"


def clean_outbreaks(raw_df: DataFrame) -> DataFrame:
    """Return typed foodborne outbreaks that have a pathogen, dated to the first of the month.

    IDs are not assigned, since they require a global sort and most queries don't need them.
    """
    return _with_onset(
        raw_df.filter(OUTBREAK_FILTER),
        [],
        _build_select_exprs(_REPORT_EXPRS, _REPORT_EXPRS),
    )


def aggregate_outbreak_cohorts(
    raw_df: DataFrame, *keys: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the `clean_outbreaks` rows into cohorts by year, month, pathogen text and `keys`.

    Each cohort has an `outbreaks` count and harm totals, and is matched as a single row.
    Aggregating first means date parsing and keyword search run once per cohort. Different raw
    strings for the same month form separate cohorts. Raw columns in `keep` are also grouping keys.
    """
    group_columns = [name for name in _REPORT_EXPRS if name in ("pathogen_raw", *keys)]
    select_exprs = _build_select_exprs(_REPORT_EXPRS, [*group_columns, *HARM_COLUMNS])
    reports = raw_df.filter(OUTBREAK_FILTER).selectExpr(
        *keep, "year", "month", *select_exprs
    )
    cohorts = count_outbreaks(reports, *keep, "year", "month", *group_columns)
    return _with_onset(cohorts, keep, [*group_columns, "outbreaks", *HARM_COLUMNS])


def assign_outbreak_ids(
    raw_df: DataFrame, columns: Sequence[str] = (), store: bool = False
) -> DataFrame:
    """Return cleaned outbreaks with a deterministic `outbreak_id`; `columns` selects a subset."""

    def project(numbered_df: DataFrame) -> DataFrame:
        typed_df = _with_onset(
            numbered_df,
            ["outbreak_id"],
            _build_select_exprs(_REPORT_EXPRS, columns or _REPORT_EXPRS),
        )
        return typed_df.selectExpr("outbreak_id", *columns) if columns else typed_df

    filtered_df = raw_df.filter(OUTBREAK_FILTER).selectExpr(*_ID_ORDER)
    return number_rows(
        filtered_df, _ID_ORDER[:2], _ID_ORDER[2:], "outbreak_id", project, store
    )


def _build_select_exprs(
    column_exprs: Mapping[str, str], columns: Iterable[str]
) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in column_exprs.items() if name in columns]


def _with_onset(
    df: DataFrame, leading_exprs: Sequence[str], trailing_exprs: Sequence[str]
) -> DataFrame:
    typed_df = df.selectExpr(
        *leading_exprs,
        *_build_select_exprs(_ONSET_EXPRS, _ONSET_EXPRS),
        *trailing_exprs,
    )
    return typed_df.selectExpr("*", _OUTBREAK_DATE_EXPR)
