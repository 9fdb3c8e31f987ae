"""Tests for staging, matching and marts, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from lagline import queries
from lagline.plans.matching import PathogenMap, match_recalls
from lagline.plans.staging import clean_recalls, assign_outbreak_ids
from lagline.quality.declared import all_passed
from lagline.quality.unreadable import UnparseableValueError
from lagline.sources.keyword_map import default_keyword_map
from lagline.sources.tables import read_table
from tests.awkward import KEYWORDS
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_outbreak,
    make_recall,
    table,
    write_tables,
)


@pytest.fixture
def folder(tmp_path):
    def write_inputs(outbreaks=(), recalls=()) -> str:
        raw_tables = {"raw_outbreaks": outbreaks, "raw_recalls": recalls}
        return write_tables(tmp_path, pathogen_mapping=KEYWORDS, **raw_tables)

    return write_inputs


def test_outbreak_ids_follow_raw_string_order_with_nulls_last(spark, folder):
    data_dir = folder(
        [make_outbreak("2011", month, "x") for month in (None, "2", "10", "05")]
    )
    staged_df = queries.stage_outbreaks(spark, data_dir).orderBy("outbreak_id")
    assert [row.outbreak_month for row in staged_df.collect()] == [5, 10, 2, None]
    assert spark.table("bronze.stage_outbreaks").count() == 4


def test_strict_mode_raises_only_on_unparseable_dates(spark, folder):
    data_dir = folder(
        [make_outbreak("2011.0", None, "x", illnesses="many")],
        [make_recall("R-1", "20110101", "x", report_date="2011-02-01")],
    )
    assert (
        queries.stage_outbreaks(spark, data_dir, strict=True).first().illnesses is None
    )
    assert queries.stage_recalls(spark, data_dir).first().report_date is None
    with pytest.raises(UnparseableValueError, match="report_date.*2011-02-01"):
        queries.stage_recalls(spark, data_dir, strict=True)


def test_match_window_bounds_are_inclusive(spark, folder):
    recall_dates = ["20010101", "20030630", "20050701", "20061231"]
    data_dir = folder(
        [
            make_outbreak(year, "1", "Alphella")
            for year in ("2001", "2003", "2005", "2007")
        ],
        [make_recall("R-1", day, "Alphella") for day in recall_dates],
    )
    matches_df = queries.match_first_recall(spark, data_dir).select(
        "outbreak_year", "days_to_recall"
    )
    assert sorted(matches_df.collect()) == [(2001, 0), (2003, 180)]
    assert spark.table("silver.match_first_recall").count() == 2


def test_matches_earliest_recall_across_pathogens_with_recall_number_tiebreak(
    spark, folder
):
    recalls = [
        make_recall("R-1", "20200110", "Alphella"),
        make_recall(None, "20200105", "Betavirus"),
        make_recall("R-9", "20200105", "Betavirus"),
        make_recall("R-10", "20200105", "ring-coat virus"),
        make_recall("R-0", "20200102", "Betavirus", product_type="Drugs"),
    ]
    data_dir = folder([make_outbreak("2020", "1", "Alphella; Betavirus")], recalls)
    assert queries.match_first_recall(spark, data_dir).first().recall_number == "R-10"
    assert queries.mart_lag_by_pathogen(spark, data_dir).first()[:3] == (
        "Viral",
        "Alphella",
        1,
    )


def test_year_over_year_change_skips_gaps_and_uses_unrounded_means(spark, folder):
    months = [
        ("2010", "1"),
        ("2010", "1"),
        ("2010", "8"),
        ("2013", "1"),
        *[("2013", "8")] * 2,
    ]
    data_dir = folder(
        [
            make_outbreak(year, month, "Alphella", illnesses="2.0")
            for year, month in months
        ],
        [
            make_recall("R", day, "Alphella")
            for day in ("20100101", "20100802", "20130101", "20130802")
        ],
    )
    assert queries.mart_lag_by_year(spark, data_dir).collect() == [
        (2010, 3, 0.3, 0.0, 6, None, None),
        (2013, 3, 0.7, 1.0, 6, None, 0.3),
    ]


@pytest.mark.parametrize(
    "name",
    ["mart_lag_by_pathogen", "mart_lag_by_food_category", "mart_recall_severity"],
)
def test_marts_are_saved_and_sorted_by_ascending_average_lag(spark, awkward_dir, name):
    mart_df = getattr(queries, name)(spark, awkward_dir)
    avg_lags = [row.avg_days_to_recall for row in mart_df.collect()]
    assert avg_lags == sorted(avg_lags)
    assert_same_rows(spark.table(f"gold.{name}"), mart_df)


def test_pathogen_map_above_inline_limit_returns_same_matches(spark, awkward_dir):
    table_names = ("raw_outbreaks", "raw_recalls", "pathogen_mapping")
    outbreaks_df, recalls_df, keywords_df = (
        read_table(spark, awkward_dir, name) for name in table_names
    )
    pathogen_map = PathogenMap(keywords_df, inline_limit=0)
    matches_df = match_recalls(
        assign_outbreak_ids(outbreaks_df), clean_recalls(recalls_df), pathogen_map
    )
    assert_same_rows(matches_df, run_reference_sql("match_first_recall", awkward_dir))


def test_default_keyword_map_matches_abbreviated_pathogen_name(spark):
    # Both records are synthetic.
    outbreaks_df = table(
        spark, "raw_outbreaks", [make_outbreak("2020", "3", "Escherichia coli, other")]
    )
    recalls_df = table(
        spark, "raw_recalls", [make_recall("R-1", "20200309", "May contain E. COLI")]
    )
    pathogen_map = PathogenMap(default_keyword_map(spark))
    match = match_recalls(
        assign_outbreak_ids(outbreaks_df), clean_recalls(recalls_df), pathogen_map
    ).first()
    assert (match.recall_initiation_date, match.days_to_recall) == (date(2020, 3, 9), 8)


def test_valid_feeds_pass_all_quality_rules(spark, folder, awkward_dir):
    valid_recall = make_recall(
        "R-1", "20200101", "x", recalling_firm="Acme", classification="Class II"
    )
    assert all_passed(
        queries.quality_report(
            spark, folder([make_outbreak("2020", "1", "x")], [valid_recall])
        )
    )
    assert not all_passed(queries.quality_report(spark, awkward_dir))


def test_quality_gate_passes_or_quarantines_every_recall(spark, awkward_dir):
    queries.quality_gate_recalls(spark, awkward_dir)
    quarantined_df = spark.table("bronze.quarantined_recalls").drop("failed_rules")
    combined_df = spark.table("bronze.passed_recalls").union(quarantined_df)
    assert_same_rows(combined_df, run_reference_sql("stage_recalls", awkward_dir))
