"""Greedy one-to-one matching: each recall matches at most one outbreak per pathogen.

Outbreaks are processed in order, and each is assigned the earliest unassigned recall in its match
window. With both sides ranked in that order, a month's outbreaks map to a contiguous range of
recall ranks. The only sequential step is finding where each range starts, which operates on one
row per month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct, trunc

from lagline.functions.text import is_non_empty
from lagline.operators.execution import (
    materialize_lookup,
    materialize,
    run_concurrently,
)
from lagline.operators.numbering import number_rows
from lagline.plans.feeds import Feeds
from lagline.plans.matching import DAYS_TO_RECALL, explode_recall_windows
from lagline.plans.staging import RECALL_DATE

_MONTH_KEYS = ["pathogen_keyword", "outbreak_date"]


def rank_outbreaks(tagged_outbreaks: DataFrame) -> DataFrame:
    """Rank dated outbreaks by pathogen, month and id, storing the rank in `turn`."""
    dated_outbreaks = materialize(
        tagged_outbreaks.select(*_MONTH_KEYS, "outbreak_id")
    ).dropna()
    return number_rows(
        dated_outbreaks, _MONTH_KEYS, ["outbreak_id"], "turn", store=True
    )


def rank_recalls(tagged_recalls: DataFrame) -> DataFrame:
    """Rank recalls by pathogen, date and recall number, storing the rank in `place`.

    Recalls are first deduplicated by pathogen and recall number, keeping the earliest date.
    """
    deduped_recalls = materialize(
        tagged_recalls.filter(is_non_empty("recall_number"))
        .groupBy("pathogen_keyword", "recall_number")
        .agg(F.min(RECALL_DATE).alias(RECALL_DATE))
        .dropna()
    ).withColumn("month", trunc(RECALL_DATE, "month"))
    primary_sort_cols = ["pathogen_keyword", "month"]
    secondary_sort_cols = [RECALL_DATE, "recall_number"]
    return number_rows(
        deduped_recalls, primary_sort_cols, secondary_sort_cols, "place", store=True
    )


def _compute_rank_offsets(
    ranked_outbreaks: DataFrame, ranked_recalls: DataFrame
) -> DataFrame:
    """Compute the offset from outbreak rank to recall rank (`shift`) per pathogen and month.

    `run_end` is the exclusive upper bound of the recall ranks assigned to that month.
    """
    monthly_outbreaks = ranked_outbreaks.groupBy(*_MONTH_KEYS).agg(
        F.min("turn").alias("turn"), count("*").alias("wanted")
    )
    daily_rank_bounds = ranked_recalls.groupBy("pathogen_keyword", RECALL_DATE).agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    window_rank_bounds = (
        explode_recall_windows(daily_rank_bounds)
        .groupBy(*_MONTH_KEYS)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    month_struct = struct("outbreak_date", "turn", "wanted", "low", "high")
    range_ends_sql = """aggregate(months, array(0L), (ends, m) ->
        array_append(ends, least(greatest(element_at(ends, -1), m.low) + m.wanted, m.high + 1)))"""
    offsets_sql = """transform(months, (m, i) -> struct(
        m.outbreak_date, greatest(ends[i], m.low) - m.turn AS shift, ends[i + 1] AS run_end))"""
    return (
        monthly_outbreaks.join(window_rank_bounds, _MONTH_KEYS)
        .groupBy("pathogen_keyword")
        .agg(sort_array(collect_list(month_struct)).alias("months"))
        .withColumn("ends", expr(range_ends_sql))
        .selectExpr("pathogen_keyword", f"inline({offsets_sql})")
    )


def pair_by_rank(ranked_outbreaks: DataFrame, ranked_recalls: DataFrame) -> DataFrame:
    """Left join each row from `rank_outbreaks` to its assigned row from `rank_recalls`."""
    # Give outbreaks with no recall unique negative join keys to avoid skew on a null key.
    recall_rank_sql = "if(turn + shift < run_end, turn + shift, -turn) AS place"
    return (
        ranked_outbreaks.join(
            materialize_lookup(_compute_rank_offsets(ranked_outbreaks, ranked_recalls)),
            _MONTH_KEYS,
            "left",
        )
        .selectExpr("*", recall_rank_sql)
        .join(ranked_recalls.drop("pathogen_keyword"), "place", "left")
        .selectExpr(
            "pathogen_keyword",
            "outbreak_id",
            "outbreak_date",
            "recall_number",
            RECALL_DATE,
            DAYS_TO_RECALL,
        )
    )


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outbreaks to recalls, using each recall at most once per pathogen."""
    feeds = Feeds(spark, data_dir)
    pathogens = feeds.pathogens
    ranked_outbreaks, ranked_recalls = run_concurrently(
        spark,
        lambda: rank_outbreaks(pathogens.tag_outbreaks(feeds.numbered_outbreaks())),
        lambda: rank_recalls(pathogens.tag_recalls(feeds.recalls())),
    )
    return pair_by_rank(ranked_outbreaks, ranked_recalls)
