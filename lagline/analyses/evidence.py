"""Extract match evidence from recall free text: distribution locations and product foods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    explode,
    lit,
    lower,
)

from lagline.operators.keywords import KeywordTable
from lagline.operators.phrases import select_phrase_anchors, tag_phrases

# The `state` value for multistate outbreaks, and the keyword for nationwide distribution.
MULTISTATE = "Multistate"
NATIONWIDE = "nationwide"


def outbreak_location_terms() -> Column:
    """Return an array of the distribution pattern terms that cover an outbreak's `state`."""
    terms = array(lit(NATIONWIDE), lower(coalesce("state", lit(""))))
    return array_distinct(array_remove(terms, ""))


def with_distribution_locations(recalls: DataFrame, outbreaks: DataFrame) -> DataFrame:
    """Add a `reached` column of the outbreak locations in each recall's distribution pattern."""
    locations = outbreaks.select(
        explode(outbreak_location_terms()).alias("place")
    ).distinct()
    location_lookup = KeywordTable(locations)
    return location_lookup.with_labels(
        recalls, "distribution_pattern", "place", "place", "reached"
    )


def explode_product_foods(recalls: DataFrame, foods: DataFrame) -> DataFrame:
    """Explode each recall into a row per food in its description, plus a row with a null `food`.

    `foods` must have a single column of lowercase names and may contain duplicates.
    """
    tagged_recalls = tag_phrases(
        recalls, "product_description", select_phrase_anchors(foods.toDF("phrase"))
    )
    return tagged_recalls.withColumnRenamed("phrase", "food")


def explode_with_wildcard(array_col: Column | str) -> Column:
    """Explode an array, adding one null row that acts as a wildcard."""
    return explode(concat(array_col, array(lit(None))))
