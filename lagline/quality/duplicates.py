"""Near-duplicate detection for outbreaks and products."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, size, struct

from lagline.functions.text import (
    LETTERS_AND_DIGITS,
    distinct_words,
    normalize_text,
    is_non_empty,
)
from lagline.operators.execution import materialize_lookup, materialize
from lagline.operators.grouping import null_safe_join
from lagline.operators.similarity import TILE, find_similar_sets
from lagline.plans.feeds import Feeds
from lagline.schemas import HARM_COLUMNS

_REPORT_TEXT_COLUMNS = ("state", "pathogen_raw", "setting", "food_vehicle")
_REPORT_DEDUP_KEY = ("outbreak_date", "illnesses", *_REPORT_TEXT_COLUMNS)


def find_duplicate_reports(outbreaks: DataFrame) -> DataFrame:
    """Find outbreaks matching a lower-ID one on month, illnesses, location, pathogen and food."""
    normalized_df = outbreaks.withColumns(
        {name: normalize_text(name) for name in _REPORT_TEXT_COLUMNS}
    )
    reports = normalized_df.dropna(subset=["outbreak_date", "illnesses"])
    groups = reports.groupBy(*_REPORT_DEDUP_KEY).agg(
        F.min("outbreak_id").alias("kept_outbreak_id"),
        count("*").alias("group_size"),
        min_by("hospitalizations", "outbreak_id").alias("kept_hospitalizations"),
        min_by("deaths", "outbreak_id").alias("kept_deaths"),
    )
    same_outcomes = (
        "hospitalizations <=> kept_hospitalizations AND deaths <=> kept_deaths"
    )
    return (
        null_safe_join(
            reports,
            materialize_lookup(groups.filter("group_size > 1")),
            _REPORT_DEDUP_KEY,
        )
        .filter("outbreak_id <> kept_outbreak_id")
        .withColumn("outcomes_differ", ~expr(same_outcomes))
        .select("outbreak_id", "kept_outbreak_id", "group_size", "outcomes_differ")
    )


def duplicate_outbreak_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate outbreaks; the feed has no primary key and duplicates inflate marts."""
    columns = (*_REPORT_TEXT_COLUMNS, *HARM_COLUMNS)
    return find_duplicate_reports(
        Feeds(spark, data_dir).numbered_outbreaks(*columns, store=True)
    )


def find_similar_products(
    recalls: DataFrame, threshold: Fraction = Fraction(4, 5), tile_size: int = TILE
) -> DataFrame:
    """Return near-duplicate product descriptions within a firm, each with one similar match."""
    products = materialize(
        recalls.filter(
            is_non_empty("recalling_firm") & is_non_empty("product_description")
        )
        .selectExpr("recalling_firm AS group_id", "product_description AS set_id")
        .distinct()
        .withColumn("words", distinct_words("set_id", LETTERS_AND_DIGITS))
    )
    return (
        find_similar_sets(products.filter(size("words") > 0), threshold, tile_size)
        .groupBy("set_id", "group_id")
        .agg(F.max(struct("similarity", "partner_id")).alias("best"))
        .selectExpr(
            "group_id AS recalling_firm",
            "set_id AS product_description",
            "best.partner_id AS similar_description",
            "best.similarity",
        )
    )


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products from the same firm whose descriptions share at least 80% of their words."""
    return find_similar_products(Feeds(spark, data_dir).recalls())
