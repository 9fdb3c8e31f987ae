"""Matches that require a shared location or food in addition to a shared pathogen.

The location or food is held in the `trait` column and added to the pathogen and month join key.
First recalls are precomputed per key, so these matches also avoid expanding to all
outbreak-recall pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, when

from lagline.analyses.evidence import (
    MULTISTATE,
    explode_with_wildcard,
    explode_product_foods,
    outbreak_location_terms,
    with_distribution_locations,
)
from lagline.functions.text import list_entries
from lagline.operators.execution import materialize_lookup
from lagline.operators.grouping import null_safe_join, sort_key
from lagline.plans.feeds import Feeds
from lagline.plans.matching import DAYS_TO_RECALL, select_first_recalls
from lagline.plans.staging import RECALL_DATE

_RECALL = (RECALL_DATE, "recall_number", "pathogen_category")


def _first_matching_recall(
    outbreak_keys: DataFrame, first_recalls: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each outbreak's earliest recall across the join keys flagged by `accepts`.

    A null `trait` is a wildcard present on every recall and outbreak. It yields the pathogen-only
    match, which is the baseline for `extra_days`.
    """
    return (
        null_safe_join(
            outbreak_keys, first_recalls, ["outbreak_date", "pathogen_keyword", "trait"]
        )
        .groupBy("outbreak_id", "outbreak_date", *extra_columns)
        .agg(
            F.min(when(col("accepts"), sort_key(_RECALL))).alias("recall"),
            F.min(RECALL_DATE).alias("plain_date"),
        )
        .filter("recall IS NOT NULL")
        .select("*", "recall.*")
        .selectExpr(
            "outbreak_id",
            *extra_columns,
            "recall_number",
            RECALL_DATE,
            "pathogen_category",
            DAYS_TO_RECALL,
            f"bigint(datediff({RECALL_DATE}, plain_date)) AS extra_days",
        )
    )


def match_within_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outbreak to the first recall whose product was also distributed in its state."""
    feeds = Feeds(spark, data_dir)

    def build_location_lookup() -> DataFrame:
        candidates = feeds.pathogens.offers(
            feeds.recalls(), *_RECALL, keep=["distribution_pattern"]
        )
        with_locations = with_distribution_locations(candidates, feeds.outbreaks())
        by_location = with_locations.withColumn(
            "trait", explode_with_wildcard("reached")
        )
        return materialize_lookup(select_first_recalls(by_location, "trait"))

    outbreaks, first_recalls = feeds.number_while(build_location_lookup, "state")
    outbreak_keys = (
        feeds.pathogens.tag_outbreaks(outbreaks)
        .withColumn("trait", explode_with_wildcard(outbreak_location_terms()))
        .withColumn("accepts", isnotnull("trait") | (col("state") == MULTISTATE))
    )
    return _first_matching_recall(outbreak_keys, first_recalls, "state")


def match_on_food_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outbreak to the first recall whose product also mentions a suspected food."""
    feeds = Feeds(spark, data_dir)
    suspected_foods = list_entries("food_vehicle")

    def build_food_lookup() -> DataFrame:
        recalls = feeds.spread_recalls()
        candidates = feeds.pathogens.offers(
            recalls, *_RECALL, keep=["product_description"]
        )
        foods = (
            feeds.outbreaks()
            .select("food_vehicle")
            .distinct()
            .select(explode(suspected_foods))
        )
        by_food = explode_product_foods(candidates, foods).withColumnRenamed(
            "food", "trait"
        )
        return materialize_lookup(select_first_recalls(by_food, "trait"))

    outbreaks, first_recalls = feeds.number_while(build_food_lookup, "food_vehicle")
    outbreak_keys = (
        feeds.pathogens.tag_outbreaks(outbreaks.filter("food_vehicle <> ''"))
        .withColumn("trait", explode_with_wildcard(suspected_foods))
        .withColumn("accepts", isnotnull("trait"))
    )
    return _first_matching_recall(outbreak_keys, first_recalls)
