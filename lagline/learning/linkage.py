"""Probabilistic record linkage of outbreaks to candidate recalls (Fellegi and Sunter, 1969).

There are no labelled pairs. However, true matches (pairs with a common cause) tend to agree on
several fields at once and non-matches do not, so expectation-maximization (EM) can separate them
using only the pair count per *agreement pattern*.

The counts are computed without materializing pairs. Both feeds are aggregated by pathogen, month,
place and food, with wildcard rows for place and food, and counts with equal keys are multiplied.
Pairs that share several foods are counted once per food, and the overcount is then subtracted.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    concat_ws,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    last_day,
    lit,
    sequence,
    sort_array,
    trunc,
)

from lagline.analyses.evidence import (
    NATIONWIDE,
    explode_with_wildcard,
    explode_product_foods,
    outbreak_location_terms,
    with_distribution_locations,
)
from lagline.functions.text import list_entries
from lagline.operators.execution import (
    create_local_df,
    materialize_lookup,
    materialize,
    run_concurrently,
)
from lagline.operators.grouping import (
    get_first_rows,
    null_safe_join,
    sort_key,
    union_by_name,
)
from lagline.plans.feeds import Feeds
from lagline.plans.lag_measures import count_outbreaks
from lagline.plans.matching import DAYS_TO_RECALL, HORIZON_DAYS, PathogenMap
from lagline.plans.staging import RECALL_DATE

PLACE_LEVELS = ("none", "nationwide", "state")

# Initial m-probabilities: each pattern field's distribution over its levels among true matches.
INITIAL_LEVEL_PROBS = {
    "sole_pathogen": (0.1, 0.9),
    "months_later": (0.35, 0.25, 0.15, 0.1, 0.1, 0.05),
    "place_level": (0.1, 0.3, 0.6),
    "same_food": (0.4, 0.6),
}
# Prior strength, as a pseudo-count of true matches, so enough data outweighs the initial values.
PRIOR_PAIR_COUNT = 50
# EM has converged when no pattern's probability changes by more than this fraction of the maximum.
TOLERANCE = 1e-7
GIVE_UP_AFTER = 100_000

_PATTERN_FIELDS = list(INITIAL_LEVEL_PROBS)
_SHAPE = [len(levels) for levels in INITIAL_LEVEL_PROBS.values()]
# Ordinal axes: level 0 is counted as a wildcard, and match weight never decreases with level.
_GRADED_AXES = [_PATTERN_FIELDS.index(name) for name in ("place_level", "same_food")]
_COMPARISON_COLUMNS = (
    "pathogen_raw",
    "state",
    "food_vehicle",
    "food_contaminated_ingredient",
)
_BLOCKING_KEYS = ["pathogen_keyword", "place", "food"]
_OUTBREAK_KEY = ["outbreak_date", "sole_pathogen", *_BLOCKING_KEYS]


def _suspected_foods() -> Column:
    """Return the distinct contaminated ingredients and suspected foods as an array."""
    return list_entries(concat_ws(";", "food_contaminated_ingredient", "food_vehicle"))


def _outbreak_keys(outbreaks: DataFrame, pathogens: PathogenMap) -> DataFrame:
    return (
        pathogens.list_for_outbreaks(outbreaks)
        .withColumns({"foods": _suspected_foods(), "places": outbreak_location_terms()})
        .withColumn("sole_pathogen", expr("int(size(pathogens) = 1)"))
        .withColumn("pathogen_keyword", explode("pathogens"))
        .withColumn("food", explode_with_wildcard("foods"))
        .withColumn("place", explode_with_wildcard("places"))
    )


def _recall_keys(
    recalls: DataFrame, outbreaks: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Explode tagged recalls by blocking key, adding all suspected `foods` that they mention."""
    tagged = materialize(
        with_distribution_locations(pathogens.tag_recalls(recalls), outbreaks).select(
            RECALL_DATE,
            "recall_number",
            "pathogen_keyword",
            "reached",
            "product_description",
        )
    )
    products = tagged.select("product_description").distinct()
    product_foods = explode_product_foods(
        products, outbreaks.select(explode(_suspected_foods()))
    )
    foods = product_foods.groupBy("product_description").agg(
        collect_set("food").alias("foods")
    )
    places_expr = (
        f"if(array_contains(reached, '{NATIONWIDE}'), array('{NATIONWIDE}'), reached)"
    )
    return (
        null_safe_join(tagged, foods, ["product_description"])
        .withColumn("food", explode_with_wildcard("foods"))
        .withColumn("place", explode_with_wildcard(expr(places_expr)))
    )


def _join_within_window(
    outbreak_counts: DataFrame, recall_counts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join outbreak and recall counts on the blocking and extra keys, within the match window."""
    month_offsets = explode(
        sequence(lit(0), lit(len(INITIAL_LEVEL_PROBS["months_later"]) - 1))
    )
    exploded = outbreak_counts.withColumn("months_later", month_offsets)
    exploded = exploded.withColumn("month", add_months("outbreak_date", "months_later"))
    place_level = (
        f"CASE WHEN place IS NULL THEN 0 WHEN place = '{NATIONWIDE}' THEN 1 ELSE 2 END"
    )
    return (
        null_safe_join(
            exploded,
            recall_counts.hint("merge"),
            ["month", *_BLOCKING_KEYS, *extra_keys],
        )
        .filter(datediff(RECALL_DATE, "outbreak_date") <= HORIZON_DAYS)
        .selectExpr(
            "*",
            f"{place_level} AS place_level",
            "int(food IS NOT NULL) AS same_food",
            "double(outbreaks) * recalls AS pairs",
        )
    )


def _count_by_key(
    outbreaks: DataFrame, recalls: DataFrame, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Count outbreaks and recalls by key, keeping the earliest recall of each group.

    All recalls in a group fall within the same match windows.
    """
    window_columns = {
        "month": trunc(RECALL_DATE, "month"),
        "out_of_reach": last_day(date_sub(RECALL_DATE, HORIZON_DAYS + 1)),
    }
    earliest_recall = F.min(sort_key([RECALL_DATE, "recall_number"])).alias("first")
    return (
        outbreaks.groupBy(*_OUTBREAK_KEY, *extra_keys).agg(
            F.sum("outbreaks").alias("outbreaks")
        ),
        recalls.withColumns(window_columns)
        .groupBy(*window_columns, *_BLOCKING_KEYS, *extra_keys)
        .agg(count("*").alias("recalls"), earliest_recall)
        .select(
            "month",
            *_BLOCKING_KEYS,
            *extra_keys,
            "recalls",
            f"first.{RECALL_DATE}",
            "first.recall_number",
        ),
    )


def _overcount_corrections(outbreaks: DataFrame, recalls: DataFrame) -> DataFrame:
    """Return negative `pairs` counts that subtract a pair once per shared food after the first.

    Only food lists with at least two foods in common are joined, and only as aggregated counts.
    """
    second_food = explode(expr("filter(foods, other -> other > food)"))
    food_pairs = (
        df.withColumn("foods", sort_array("foods")).withColumn("second", second_food)
        for df in (outbreaks, recalls)
    )
    outbreak_counts, recall_counts = _count_by_key(*food_pairs, "second", "foods")
    joined = _join_within_window(
        outbreak_counts, recall_counts.withColumnRenamed("foods", "named"), "second"
    )
    is_first_shared_food = "food = array_min(array_intersect(foods, named))"
    return joined.filter(is_first_shared_food).selectExpr(
        *_PATTERN_FIELDS, "-pairs AS pairs"
    )


def aggregate_candidate_pairs(
    outbreaks: DataFrame, recalls: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Return the pattern, `pairs` count and earliest recall per outbreak key and month offset.

    Additional rows with null keys correct for pairs that were counted under multiple foods.
    """
    outbreak_keys = _outbreak_keys(
        count_outbreaks(outbreaks, "outbreak_date", *_COMPARISON_COLUMNS), pathogens
    )
    recall_keys = _recall_keys(recalls, outbreaks, pathogens)
    candidates = _join_within_window(*_count_by_key(outbreak_keys, recall_keys)).drop(
        "month", "outbreaks", "recalls"
    )
    return materialize(
        union_by_name(candidates, _overcount_corrections(outbreak_keys, recall_keys))
    )


def pattern_counts(candidates: DataFrame) -> np.ndarray:
    """Count candidate pairs per agreement pattern, as an array with one axis per field."""
    counts = np.zeros(_SHAPE)
    for *pattern, pair_count in (
        candidates.groupBy(*_PATTERN_FIELDS).sum("pairs").collect()
    ):
        counts[tuple(pattern)] = pair_count
    for axis in _GRADED_AXES:
        levels = np.moveaxis(counts, axis, 0)
        levels[0] -= levels[1:].sum(axis=0)
    return counts


class Linkage(NamedTuple):
    """Fitted linkage model: the count of candidate `pairs` and match `probability` per pattern."""

    pairs: np.ndarray
    probability: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per agreement pattern."""
        rows = [
            (*idx, self.pairs[idx], self.probability[idx])
            for idx in np.ndindex(*_SHAPE)
        ]
        fields = ", ".join(f"{name} int" for name in _PATTERN_FIELDS)
        return create_local_df(
            spark, rows, f"{fields}, pairs double, match_probability double"
        )


def fit_linkage(pair_counts: np.ndarray, most_true_pairs: int) -> Linkage:
    """Fit match probabilities to `pattern_counts` by EM, assuming conditional independence."""
    m_probs = [np.array(levels) for levels in INITIAL_LEVEL_PROBS.values()]
    num_matches = min(most_true_pairs, pair_counts.sum()) / 4
    non_match_counts = pair_counts
    probability = np.zeros(_SHAPE)
    for _ in range(GIVE_UP_AFTER):
        odds = np.array((num_matches + 1) / (pair_counts.sum() - num_matches + 1))
        for axis, field_m_probs in enumerate(m_probs):
            bayes_factors = field_m_probs / _level_shares(non_match_counts, axis, 1.0)
            adjusted_factors = (
                np.maximum.accumulate(bayes_factors)
                if axis in _GRADED_AXES
                else bayes_factors
            )
            odds = np.multiply.outer(odds, adjusted_factors)
        previous = probability
        probability = odds / (1 + odds)
        if np.abs(probability - previous).max() <= TOLERANCE * probability.max():
            return Linkage(pair_counts, probability)
        match_counts, non_match_counts = pair_counts * probability, pair_counts * (
            1 - probability
        )
        num_matches = min(match_counts.sum(), most_true_pairs)
        m_probs = [
            _level_shares(match_counts, axis, PRIOR_PAIR_COUNT * np.array(prior))
            for axis, prior in enumerate(INITIAL_LEVEL_PROBS.values())
        ]
    raise RuntimeError(f"The fit did not converge in {GIVE_UP_AFTER} iterations")


def _level_shares(
    pair_counts: np.ndarray, axis: int, pseudo_counts: np.ndarray | float
) -> np.ndarray:
    counts = (
        np.moveaxis(pair_counts, axis, 0).reshape(_SHAPE[axis], -1).sum(axis=1)
        + pseudo_counts
    )
    return counts / counts.sum()


def select_best_matches(
    outbreaks: DataFrame,
    candidates: DataFrame,
    linkage: Linkage,
    pathogens: PathogenMap,
) -> DataFrame:
    """Return the candidate recall with the highest match probability for each `outbreak_id`.

    A recall may score too low under a wildcard place or food, but it then also appears under the
    more specific key, which scores it correctly and takes precedence in ties.
    """
    pattern_scores = linkage.table(candidates.sparkSession).selectExpr(
        "* EXCEPT (pairs)",
        "-match_probability AS doubt",
        "-place_level - same_food AS vagueness",
    )
    order_by = ["doubt", RECALL_DATE, "recall_number", "vagueness", "pathogen_keyword"]
    order_by += [*_PATTERN_FIELDS, "match_probability"]
    best_per_key = materialize_lookup(
        get_first_rows(
            candidates.join(pattern_scores, _PATTERN_FIELDS), _OUTBREAK_KEY, order_by
        )
    )
    matches = null_safe_join(
        _outbreak_keys(outbreaks, pathogens), best_per_key, _OUTBREAK_KEY
    )
    return get_first_rows(matches, ["outbreak_id", "outbreak_date"], order_by).select(
        "outbreak_id",
        "pathogen_keyword",
        "recall_number",
        RECALL_DATE,
        expr(DAYS_TO_RECALL),
        *_readable_pattern(),
        "match_probability",
    )


def _readable_pattern() -> list[Column]:
    return [
        col("sole_pathogen").cast("boolean"),
        get(lit(list(PLACE_LEVELS)), "place_level").alias("place_agreement"),
        col("same_food").cast("boolean"),
    ]


def _fit_from_feeds(feeds: Feeds) -> tuple[DataFrame, Linkage]:
    """Aggregate the candidate pairs and fit the linkage model.

    Each outbreak has one cause, so the outbreak count is a rough upper bound on true matches.
    """
    candidates, num_outbreaks = run_concurrently(
        feeds.spark,
        lambda: aggregate_candidate_pairs(
            feeds.outbreaks(), feeds.spread_recalls(), feeds.pathogens
        ),
        lambda: feeds.outbreaks().count(),
    )
    return candidates, fit_linkage(pattern_counts(candidates), num_outbreaks)


def learned_match_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each outbreak to its most likely recall, based on pathogen, time, place and food."""
    feeds = Feeds(spark, data_dir)
    outbreaks, (candidates, linkage) = feeds.number_while(
        lambda: _fit_from_feeds(feeds), *_COMPARISON_COLUMNS
    )
    return select_best_matches(outbreaks, candidates, linkage, feeds.pathogens)


def match_agreement_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs per agreement pattern, with each pattern's match probability."""
    _, linkage = _fit_from_feeds(Feeds(spark, data_dir))
    return (
        linkage.table(spark)
        .filter("pairs > 0")
        .select(
            col("months_later").cast("bigint"),
            *_readable_pattern(),
            col("pairs").alias("candidate_pairs"),
            "match_probability",
        )
    )
