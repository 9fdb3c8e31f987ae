"""Test reports that have no reference SQL against brute-force results or stated error bounds."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from lagline import queries
from lagline.analyses.attribution import attribute_illnesses
from lagline.analyses.recalls import estimate_distinct_firms
from lagline.plans.feeds import Feeds
from lagline.schemas import RECALL_COLUMNS
from tests import brute_force
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_rows,
    collect_rows,
    write_tables,
)


def reference_rows(name: str, data_dir: str) -> list[dict]:
    return collect_rows(run_reference_sql(name, data_dir))


def test_schema_drift(spark, data_dir):
    expected = []
    for (run_date,), files in group_rows(
        read_rows(data_dir, "recall_files"), "run_date"
    ).items():
        records = [
            record for file in files for record in brute_force.parse_file_records(file)
        ]
        for name in {name for record in records for name in [*record, *RECALL_COLUMNS]}:
            values = [record[name] for record in records if name in record]
            string_count = sum(isinstance(value, str) for value in values)
            null_count = values.count(None)
            counts = (
                string_count,
                null_count,
                len(values) - string_count - null_count,
                len(records) - len(values),
            )
            expected.append((run_date, name, name in RECALL_COLUMNS, *counts))
    assert sorted(queries.recall_schema_drift(spark, data_dir).collect()) == sorted(
        expected
    )


def test_lag_decomposition_sums_to_total_change(spark, awkward_dir):
    means = {
        r["period"]: r["avg_days_to_recall"]
        for r in reference_rows("lag_by_period", awkward_dir)
    }
    contributions = queries.lag_change_by_pathogen(spark, awkward_dir).collect()
    total = sum(row.days_from_speed + row.days_from_mix for row in contributions)
    assert total == pytest.approx(means["after"] - means["before"])


def test_firms_are_resolved_by_name_and_address(spark, data_dir):
    keys_by_firm = defaultdict(set)
    row_counts = Counter()
    for row in read_rows(data_dir, "raw_recalls"):
        firm = row["recalling_firm"]
        tokens = brute_force.tokenize(firm)
        if len(tokens) > 1 and tokens[-1] in ("inc", "llc", "co", "ltd", "corp"):
            tokens.pop()
        address = tuple(
            (row[column] or "").strip(" ").lower()
            for column in ("address_1", "postal_code")
        )
        if tokens:
            keys_by_firm[firm] |= (
                {" ".join(tokens), address} if all(address) else {" ".join(tokens)}
            )
            row_counts[firm] += 1
    expected = [
        (firm, min(cluster), len(cluster), sum(map(row_counts.get, cluster)))
        for cluster in brute_force.components(keys_by_firm)
        for firm in cluster
    ]
    assert sorted(queries.resolve_firms(spark, data_dir).collect()) == sorted(expected)


def test_events_are_linked_by_lot_code(spark, data_dir):
    lots_by_event = defaultdict(set)
    for row in read_rows(data_dir, "raw_recalls"):
        if row["event_id"]:
            lots_by_event[row["event_id"]].update(
                re.findall("LOT-[0-9]+", row["code_info"] or "")
            )
    expected = []
    for cluster in brute_force.components(lots_by_event):
        summary = (
            min(cluster),
            len(cluster),
            len(set().union(*map(lots_by_event.get, cluster))),
        )
        expected += [(event, *summary) for event in cluster]
    assert sorted(queries.lot_linked_events(spark, data_dir).collect()) == sorted(
        expected
    )


def test_one_to_one_matching_equals_sequential_greedy_matching(spark, data_dir):
    unmatched_recalls = defaultdict(dict)
    for row in reference_rows("pathogen_recalls", data_dir):
        number, recall_date = row["recall_number"], row["recall_initiation_date"]
        if number and recall_date:
            earliest_dates = unmatched_recalls[row["pathogen_keyword"]]
            earliest_dates[number] = min(
                recall_date, earliest_dates.get(number, recall_date)
            )
    dated_outbreaks = [
        row
        for row in reference_rows("pathogen_outbreaks", data_dir)
        if row["outbreak_date"]
    ]
    outbreak_groups = group_rows(
        dated_outbreaks, "outbreak_date", "outbreak_id", "pathogen_keyword"
    )
    expected = set()
    for start, outbreak_id, pathogen in sorted(outbreak_groups):
        candidates = (
            ((recall_date - start).days, number)
            for number, recall_date in unmatched_recalls[pathogen].items()
        )
        lag, number = min(
            (c for c in candidates if 0 <= c[0] <= 180), default=(None, None)
        )
        expected.add(
            (
                pathogen,
                outbreak_id,
                start,
                number,
                unmatched_recalls[pathogen].pop(number, None),
                lag,
            )
        )
    assert Counter(queries.match_one_to_one(spark, data_dir).collect()) == Counter(
        expected
    )


def test_illnesses_are_attributed_to_foods(spark, data_dir):
    expected = brute_force.attributed_illnesses(
        reference_rows("pathogen_outbreaks", data_dir), 20
    )
    assert_same_rows(queries.attribute_illnesses_to_foods(spark, data_dir), expected)


def test_attribution_handles_pathogens_exceeding_task_size_limit(spark, sample_dir):
    feeds = Feeds(spark, sample_dir)
    tagged_df = feeds.pathogens.tag_outbreaks(feeds.outbreaks())
    expected = brute_force.attributed_illnesses(
        reference_rows("pathogen_outbreaks", sample_dir), 20
    )
    assert_same_rows(attribute_illnesses(tagged_df, entries_per_task=100), expected)


def test_every_product_with_a_near_duplicate_is_reported(spark, data_dir):
    products_by_firm = defaultdict(dict)
    for row in reference_rows("stage_recalls", data_dir):
        if row["recalling_firm"] and (
            tokens := brute_force.tokenize(row["product_description"])
        ):
            products_by_firm[row["recalling_firm"]][row["product_description"]] = set(
                tokens
            )
    jaccard_scores = {
        (firm, left, right): len(a & b) / len(a | b)
        for firm, products in products_by_firm.items()
        for left, a in products.items()
        for right, b in products.items()
        if left != right and 5 * len(a & b) >= 4 * len(a | b)
    }
    actual = queries.near_duplicate_products(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        {pair[:2] for pair in jaccard_scores}
    )
    assert all(jaccard_scores[row[:3]] == row.similarity for row in actual)


def test_approx_distinct_firms_is_within_tolerance(spark, data_dir):
    exact = sorted(
        tuple(row.values()) for row in reference_rows("distinct_firms", data_dir)
    )
    estimated = sorted(queries.approx_distinct_firms(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.03)
    overall = dict(
        estimate_distinct_firms(spark.table("gold.firm_sketches"), 1, 9999).collect()
    )
    assert overall == pytest.approx({row[0]: row[4] for row in exact}, rel=0.03)


def test_bootstrap_intervals_agree_with_naive_resampling(spark, data_dir):
    lags, rng = defaultdict(list), random.Random(5)
    for row in reference_rows("match_first_recall", data_dir):
        category = "Unknown" if row["food_category"] is None else row["food_category"]
        lags[category].append(row["days_to_recall"])
    intervals = sorted(queries.lag_bootstrap_interval(spark, data_dir).collect())
    assert [row.food_category for row in intervals] == sorted(lags)
    for category, n, mean, low, high in intervals:
        means = sorted(
            sum(rng.choices(sorted(lags[category]), k=n)) / n for _ in range(2000)
        )
        assert (n, mean) == (len(lags[category]), sum(lags[category]) / n)
        assert means[10] <= low <= means[120] and means[-120] <= high <= means[-10]


def test_review_sample_is_uniform_within_strata_and_weighted(spark, data_dir):
    strata_columns = ("pathogen_category", "outbreak_year")
    strata = group_rows(reference_rows("match_first_recall", data_dir), *strata_columns)
    samples = group_rows(
        collect_rows(queries.match_review_sample(spark, data_dir)), *strata_columns
    )
    assert samples.keys() == strata.keys()
    rank_offsets = []
    for key, matches in strata.items():
        matches_by_id = {match["outbreak_id"]: match for match in matches}
        n = len(matches)
        assert (
            len({row["outbreak_id"] for row in samples[key]})
            == len(samples[key])
            == min(n, 20)
        )
        for row in samples[key]:
            assert (row.pop("stratum_size"), row.pop("weight")) == (n, n / min(n, 20))
            assert row.items() <= matches_by_id[row["outbreak_id"]].items()
            rank_offsets.append(
                (sorted(matches_by_id).index(row["outbreak_id"]) + 0.5) / n - 0.5
            )
    assert abs(sum(rank_offsets)) <= 1.2 * math.sqrt(len(rank_offsets))


@pytest.mark.parametrize("name", ["match_review_sample", "lag_bootstrap_interval"])
def test_sampling_is_independent_of_input_order(spark, sample_dir, tmp_path, name):
    table_names = ("raw_outbreaks", "raw_recalls", "pathogen_mapping")
    reversed_dir = write_tables(
        tmp_path, **{n: read_rows(sample_dir, n)[::-1] for n in table_names}
    )
    query = getattr(queries, name)
    assert_same_rows(query(spark, reversed_dir), query(spark, sample_dir))
