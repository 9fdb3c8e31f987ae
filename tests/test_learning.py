"""Tests for ML model accuracy on held-out years, data leakage and edge-case inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from lagline import queries
from lagline.learning import linkage, logistic
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_outbreak,
    make_recall,
    collect_rows,
    write_tables,
)

CLASSES = ["Class I", "Class II", "Class III"]


def reference_pandas_df(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_sql(name, data_dir).to_pandas()


def result(spark, name: str, data_dir: str) -> pd.DataFrame:
    return getattr(queries, name)(spark, data_dir).toArrow().to_pandas()


def area_under_curve(y_true: pd.Series, y_score: pd.Series) -> float:
    return (y_score.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()


def test_severity_model_meets_auc_threshold(spark, sample_dir):
    scored = result(spark, "predict_high_severity", sample_dir)
    assert (
        len(scored)
        == (reference_pandas_df("stage_recalls", sample_dir).recall_year >= 2022).sum()
    )
    labelled = scored[scored.classification.isin(CLASSES)]
    assert (
        area_under_curve(labelled.classification == "Class I", labelled.probability)
        >= 0.8
    )


def test_recall_follows_model_meets_auc_threshold(spark, sample_dir):
    scored = result(spark, "predict_recall_follows", sample_dir)
    holdout = reference_pandas_df("stage_outbreaks", sample_dir).query(
        "outbreak_year >= 2022"
    )
    matched_ids = reference_pandas_df("match_first_recall", sample_dir).outbreak_id
    assert sorted(scored.outbreak_id) == sorted(
        holdout.dropna(subset="outbreak_date").outbreak_id
    )
    assert (scored.was_matched == scored.outbreak_id.isin(matched_ids)).all()
    assert area_under_curve(scored.was_matched, scored.probability) >= 0.75


def test_lag_model_outperforms_median_baseline(spark, sample_dir):
    matches = (
        reference_pandas_df("match_first_recall", sample_dir)
        .set_index("outbreak_id")
        .sort_index()
    )
    matches["primary"] = (
        matches.pathogen_raw.str.split(";").str[0].str.strip(" ").str.lower()
    )
    training = matches.query("outbreak_year < 2022")
    holdout = matches.query("outbreak_year >= 2022")
    medians = holdout.primary.map(training.groupby("primary").days_to_recall.median())
    scored = (
        result(spark, "predict_recall_lag", sample_dir)
        .set_index("outbreak_id")
        .sort_index()
    )
    assert (
        scored.baseline_days == medians.fillna(training.days_to_recall.median())
    ).all()
    mae = scored.sub(holdout.days_to_recall, axis=0).abs().mean()
    assert mae.days_to_recall == 0 < mae.predicted_days < mae.baseline_days


def test_food_categories_are_imputed(spark, sample_dir):
    scored = result(spark, "impute_food_category", sample_dir)
    eligible = reference_pandas_df("stage_outbreaks", sample_dir).fillna(
        {"food_vehicle": "", "food_category": ""}
    )
    eligible = eligible.query("food_vehicle != ''")
    training = eligible.query(
        "food_category not in ['', 'Unknown'] and outbreak_year < 2022"
    )
    assert sorted(scored.outbreak_id) == sorted(
        eligible.drop(training.index).outbreak_id
    )
    assert scored.predicted_category.isin(training.food_category).all()
    labelled = scored[scored.food_category.isin(training.food_category)]
    assert (labelled.predicted_category == labelled.food_category).mean() >= 0.85


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample_dir):
    panel = reference_pandas_df("pathogen_month_panel", large_sample_dir).sort_values(
        "month_start"
    )
    panel["year_before"] = panel.groupby("pathogen_keyword").outbreaks.shift(12)
    holdout = panel.groupby("pathogen_keyword").tail(12)
    merged = result(spark, "forecast_monthly_outbreaks", large_sample_dir).merge(
        holdout, "outer"
    )
    assert (merged.actual_outbreaks == merged.outbreaks).all()
    assert (merged.year_before_outbreaks == merged.year_before).all()
    errors = (
        merged[["forecast_outbreaks", "year_before"]]
        .sub(merged.outbreaks, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_outbreaks < 0.85 * errors.year_before


@pytest.mark.parametrize(("last_month", "rows"), [("11", 0), ("12", 12 * 8)])
def test_forecast_requires_two_years_of_history(spark, tmp_path, last_month, rows):
    outbreaks = [
        make_outbreak("2020", "1", "Alphella"),
        make_outbreak("2021", last_month, "Alphella"),
    ]
    data_dir = write_tables(
        tmp_path, raw_outbreaks=outbreaks, pathogen_mapping=awkward.KEYWORDS
    )
    assert queries.forecast_monthly_outbreaks(spark, data_dir).count() == rows


# For each model, the columns that identify a scored row, followed by the prediction column.
PREDICTIONS = {
    "predict_high_severity": ["recall_number", "reason_for_recall", "probability"],
    "predict_recall_follows": ["was_matched", "probability"],
    "predict_recall_lag": ["days_to_recall", "predicted_days"],
    "impute_food_category": ["food_category", "predicted_category"],
    "forecast_monthly_outbreaks": [
        "pathogen_keyword",
        "month_start",
        "forecast_outbreaks",
    ],
}


@pytest.mark.parametrize("name", PREDICTIONS)
def test_holdout_rows_do_not_leak_into_training(spark, awkward_dir, tmp_path, name):
    tables = awkward.generate_tables()
    for feed, column in (
        ("raw_recalls", "recall_initiation_date"),
        ("raw_outbreaks", "year"),
    ):
        holdout_rows = [
            row for row in tables[feed] if str(row[column]).startswith("2022")
        ]
        tables[feed] += holdout_rows[:9] * 30
    original_rows, oversampled_rows = (
        collect_rows(
            getattr(queries, name)(spark, data_dir)
            .select(*PREDICTIONS[name])
            .distinct()
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(oversampled_rows, original_rows)
    assert original_rows and all(
        pd.notna(row[PREDICTIONS[name][-1]]) for row in original_rows
    )


@pytest.mark.parametrize(
    "name",
    [
        *PREDICTIONS,
        "recall_reason_topics",
        "learned_match_probability",
        "match_agreement_patterns",
    ],
)
def test_empty_feeds_return_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


def test_models_handle_empty_training_period(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pathogen_mapping=awkward.KEYWORDS,
        raw_outbreaks=[
            make_outbreak(
                "2023", "1", "Alphella", food_vehicle="fig", ifsac_category="F"
            )
        ],
        raw_recalls=[
            make_recall("R-1", "20230105", "Alphella", classification="Class I")
        ],
    )
    assert queries.predict_high_severity(
        spark, data_dir
    ).first().probability == pytest.approx(0.5)
    assert queries.predict_recall_follows(
        spark, data_dir
    ).first().probability == pytest.approx(0.5)
    assert queries.predict_recall_lag(spark, data_dir).isEmpty()
    assert queries.impute_food_category(spark, data_dir).isEmpty()
    assert (
        queries.recall_reason_topics(spark, data_dir).first().topic_words == "alphella"
    )


def test_topics_separate_defect_types(spark, large_sample_dir):
    recalls = result(spark, "recall_reason_topics", large_sample_dir)
    assert len(recalls) == len(reference_pandas_df("stage_recalls", large_sample_dir))
    assert recalls.topic_id.notna().mean() > 0.98
    defect_pattern = "(allergen|fragments|warmed|swabs|diners|misprinted)"
    defect_types = recalls.reason_for_recall.str.lower().str.extract(defect_pattern)[0]
    counts = pd.crosstab(recalls.topic_id, defect_types)
    assert counts.max(axis=1).sum() > 0.9 * counts.to_numpy().sum()


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic feeds with a true recall for every third outbreak, plus many random recalls."""
    rng = random.Random(6)
    foods, states = (
        [f"{prefix}{letter}" for letter in "abcdefghijklmnopqrst"] for prefix in "fs"
    )

    def make_food_recall(
        recall_number: str, recall_date: date, food: str, region: str
    ) -> dict:
        text_fields = {
            "product_description": f"Dried {food}",
            "distribution_pattern": f"To {region}",
        }
        return make_recall(
            recall_number, f"{recall_date:%Y%m%d}", "Alphella", **text_fields
        )

    outbreaks, recalls = [], []
    for n in range(900):
        outbreak_date = date(rng.randrange(2000, 2020), rng.randint(1, 12), 1)
        food, state = rng.choice(foods), rng.choice(states)
        fields = {"food_vehicle": food, "state": state, "illnesses": str(n)}
        pathogens = rng.choice(["Alphella"] * 5 + ["Alphella; Betavirus"])
        outbreaks.append(
            make_outbreak(
                str(outbreak_date.year), str(outbreak_date.month), pathogens, **fields
            )
        )
        if n % 3 == 0:
            recall_date = outbreak_date + timedelta(rng.randrange(59))
            recalls.append(make_food_recall(f"true-{n}", recall_date, food, state))
        recall_date = date(2000, 1, 1) + timedelta(rng.randrange(7300))
        region = rng.choice([rng.choice(states), "nationwide"])
        recalls.append(
            make_food_recall(f"R-{n}", recall_date, rng.choice(foods), region)
        )
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        pathogen_mapping=awkward.KEYWORDS,
        raw_outbreaks=outbreaks,
        raw_recalls=recalls,
    )


def test_linkage_recovers_ground_truth_matches(spark, planted_dir):
    best_matches = result(spark, "learned_match_probability", planted_dir)
    best_matches = best_matches.merge(
        reference_pandas_df("stage_outbreaks", planted_dir)
    )
    is_true_match = (
        best_matches.recall_number == "true-" + best_matches.illnesses.astype(str)
    )
    assert is_true_match.sum() >= 290
    assert best_matches.match_probability[is_true_match].median() > 0.9
    assert best_matches.match_probability[~is_true_match].median() < 0.2


def candidate_patterns(data_dir: str) -> dict[tuple, tuple]:
    """Return the agreement pattern for each (outbreak, pathogen, recall row) candidate."""
    pathogen_counts = Counter(
        reference_pandas_df("pathogen_outbreaks", data_dir).outbreak_id
    )
    patterns = {}
    for row in collect_rows(run_reference_sql("candidates", data_dir)):
        distribution, state = (
            (row[name] or "").lower() for name in ("distribution_pattern", "state")
        )
        suspect_foods = brute_force.parse_list_entries(
            row["food_contaminated_ingredient"]
        )
        suspect_foods += brute_force.parse_list_entries(row["food_vehicle"])
        state_agreement = "state" if state and state in distribution else "none"
        patterns[row["outbreak_id"], row["pathogen_keyword"], row["recall_row"]] = (
            (row["recall_initiation_date"].month - row["outbreak_date"].month) % 12,
            pathogen_counts[row["outbreak_id"]] == 1,
            "nationwide" if "nationwide" in distribution else state_agreement,
            any(
                brute_force.contains_phrase(row["product_description"], food)
                for food in suspect_foods
            ),
        )
    return patterns


@pytest.fixture(scope="module")
def many_foods_dir(tmp_path_factory) -> str:
    """Write synthetic feeds in which outbreaks and recalled products share up to four foods."""
    rng = random.Random(2)
    foods = ["kale", "tuna", "milk", "fig", "raw milk", "oats"]

    def sample_foods(separator: str) -> str:
        return separator.join(rng.sample(foods, rng.randint(0, 4)))

    def make_text_fields() -> dict:
        distribution = rng.choice(["Ohio", "nationwide", None])
        return {
            "product_description": sample_foods(" and ") or None,
            "distribution_pattern": distribution,
        }

    recall_dates = (date(2020, 1, 1) + timedelta(rng.randrange(300)) for _ in range(80))
    return write_tables(
        tmp_path_factory.mktemp("foods"),
        pathogen_mapping=awkward.KEYWORDS,
        raw_recalls=[
            make_recall("R", f"{day:%Y%m%d}", "Alphella", **make_text_fields())
            for day in recall_dates
        ],
        raw_outbreaks=[
            make_outbreak(
                "2020",
                str(n % 4 + 1),
                "Alphella",
                food_vehicle=sample_foods("; "),
                state="Ohio",
            )
            for n in range(60)
        ],
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty", "many_foods"])
def test_linkage_matches_brute_force_pairwise_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    patterns = candidate_patterns(data_dir)
    max_probabilities = Counter()
    fitted_patterns = queries.match_agreement_patterns(spark, data_dir).collect()
    assert {row[:4]: row.candidate_pairs for row in fitted_patterns} == Counter(
        patterns.values()
    )
    probability_by_pattern = {row[:4]: row.match_probability for row in fitted_patterns}
    for (outbreak_id, *_), pattern in patterns.items():
        max_probabilities[outbreak_id] = max(
            max_probabilities[outbreak_id], probability_by_pattern[pattern]
        )
    best_matches = queries.learned_match_probability(spark, data_dir).collect()
    assert {
        row.outbreak_id: row.match_probability for row in best_matches
    } == pytest.approx(max_probabilities)


def test_linkage_matches_on_any_listed_food(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pathogen_mapping=awkward.KEYWORDS,
        raw_outbreaks=[
            make_outbreak("2020", "1", "Alphella", food_vehicle="kale; tuna")
        ],
        raw_recalls=[
            make_recall(
                "milk", "20200110", "Alphella", product_description="Whole milk"
            ),
            make_recall(
                "tuna", "20200111", "Alphella", product_description="Canned tuna"
            ),
        ],
    )
    assert (
        queries.learned_match_probability(spark, data_dir).first().recall_number
        == "tuna"
    )


def test_large_sample_outweighs_linkage_prior():
    lag_probs = [0.02, 0.02, 0.06, 0.1, 0.3, 0.5]
    match_counts = 1e6 * reduce(
        np.multiply.outer, ([0.1, 0.9], lag_probs, [0.1, 0.2, 0.7], [0.2, 0.8])
    )
    non_match_probs = [0.5] * 2, [1 / 6] * 6, [0.8, 0.15, 0.05], [0.97, 0.03]
    non_match_counts = 1e8 * reduce(np.multiply.outer, non_match_probs)
    fitted = linkage.fit_linkage(
        match_counts + non_match_counts, most_true_pairs=3_000_000
    )
    assert fitted.probability == pytest.approx(
        match_counts / (match_counts + non_match_counts), abs=0.01
    )


def make_word(number: int) -> str:
    """Encode a number as a synthetic word containing only letters."""
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:04}")


def test_imputation_handles_high_cardinality_food_categories(spark, tmp_path):
    outbreaks = [
        make_outbreak(
            year,
            "1",
            "Alphella",
            food_vehicle=make_word(n),
            ifsac_category=f"Group {n}",
        )
        for year in ["2010"] * 12 + ["2023"] * 2
        for n in range(150)
    ]
    scored = result(
        spark, "impute_food_category", write_tables(tmp_path, raw_outbreaks=outbreaks)
    )
    assert (
        len(scored) == 300 and (scored.predicted_category == scored.food_category).all()
    )


def test_severity_model_learns_from_rare_tokens(spark, tmp_path):
    recalls = [
        make_recall(
            f"R-{n}",
            f"{year}0101",
            f"Found {make_word(n)}",
            classification=CLASSES[n % 3],
        )
        for year in (2010, 2011, 2012, 2013, 2023)
        for n in range(1500)
    ]
    scored = result(
        spark, "predict_high_severity", write_tables(tmp_path, raw_recalls=recalls)
    )
    assert (
        area_under_curve(scored.classification == "Class I", scored.probability) >= 0.99
    )


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(logistic, "GIVE_UP_AFTER", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        queries.predict_high_severity(spark, awkward_dir)


def test_all_reasons_with_tokens_get_same_topic_regardless_of_parallelism(
    spark, tmp_path, monkeypatch
):
    reasons = [
        f"{make_word(n)} {make_word(5000 + n % 30) * (n % 6 == 0)}" for n in range(1200)
    ]
    recalls = [
        make_recall("R", "20200101", reason)
        for reason in [*reasons, "of the", "7", "?!", "", None]
    ]
    data_dir = write_tables(tmp_path, raw_recalls=recalls)
    runs = []
    for parallelism in (4, 8):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        runs.append(collect_rows(queries.recall_reason_topics(spark, data_dir)))
    assert_same_rows(*runs)
    unassigned_reasons = {
        row["reason_for_recall"] for row in runs[0] if row["topic_id"] is None
    }
    assert unassigned_reasons == {"?!", "", None}
