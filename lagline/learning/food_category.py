"""Impute the food category, which is missing from about half of all outbreak reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    desc,
    expr,
    lit,
    log,
    md5,
    split,
    struct,
    to_json,
    unhex,
)

from lagline.functions.text import distinct_words, is_non_empty, list_entries
from lagline.learning import FIRST_SCORED_YEAR
from lagline.operators.execution import materialize_lookup, materialize
from lagline.operators.grouping import null_safe_join
from lagline.plans.feeds import Feeds
from lagline.plans.marts import UNKNOWN_FOOD

SMOOTHING = 0.01

_INPUTS = ("food_vehicle", "food_contaminated_ingredient", "pathogen_raw", "setting")


def _with_terms(outbreaks: DataFrame) -> DataFrame:
    """Add a `terms` array column, with each term prefixed by its feature name."""
    foods, ingredient, pathogens, settings = (
        coalesce(name, lit("")) for name in _INPUTS
    )
    terms_by_feature = {
        "first food": F.slice(list_entries(foods), 1, 1),
        "food word": distinct_words(foods),
        "ingredient": list_entries(ingredient),
        "ingredient word": distinct_words(ingredient),
        "pathogen": list_entries(pathogens),
        "setting": list_entries(settings),
    }
    # An empty feature yields just its prefix, so a missing value also becomes a term.
    prefixed_terms = (
        concat(lit(f"{feature}: "), array_join(terms, f";{feature}: "))
        for feature, terms in terms_by_feature.items()
    )
    return outbreaks.withColumn("terms", split(concat_ws(";", *prefixed_terms), ";"))


class FoodModel(NamedTuple):
    """Naive Bayes model, stored as two DataFrames to scale to any number of terms and categories.

    A category's score is its `prior`, plus `unseen` for each term, plus the `evidence` of each term
    it co-occurred with in training. Reports with no known term default to the `commonest` category.
    """

    categories: DataFrame
    evidence: DataFrame
    commonest: str


def _log(value: Column) -> Column:
    """Return the natural log in fixed point (scaled by 1e6), so sums are order-independent."""
    return F.round(log(value) * 1e6).cast("long")


def fit_food_category(labelled: DataFrame) -> FoodModel | None:
    """Fit a naive Bayes classifier for `food_category`, or return None if the input is empty."""
    examples = _with_terms(labelled.groupBy("food_category", *_INPUTS).count())
    term_counts = materialize(
        examples.selectExpr(
            "food_category AS category", "count", "posexplode(terms) AS (at, term)"
        )
        .groupBy("category", "term")
        .agg(F.sum("count").alias("uses"), expr("sum(if(at = 0, count, 0)) AS reports"))
    )
    totals = term_counts.groupBy("category").agg(
        *(F.sum(n).alias(n) for n in ("uses", "reports"))
    )
    majority_class = totals.orderBy(desc("reports"), "category").first()
    if majority_class is None:
        return None
    vocab_size = term_counts.select(count_distinct("term")).scalar()
    unseen = _log(SMOOTHING / (col("uses") + SMOOTHING * vocab_size)).alias("unseen")
    evidence = _log(1 + col("uses") / SMOOTHING).alias("evidence")
    return FoodModel(
        materialize_lookup(
            totals.select("category", _log(col("reports")).alias("prior"), unseen)
        ),
        materialize_lookup(term_counts.select("term", "category", evidence)),
        majority_class.category,
    )


def with_predicted_category(outbreaks: DataFrame, model: FoodModel | None) -> DataFrame:
    """Add a `predicted_category` column. Return an empty DataFrame if `model` is None."""
    if model is None:
        return outbreaks.limit(0).selectExpr("*", "string(NULL) AS predicted_category")
    keyed = outbreaks.withColumn("_inputs", unhex(md5(to_json(struct(*_INPUTS)))))
    terms = _with_terms(keyed.select("_inputs", *_INPUTS).distinct()).selectExpr(
        "_inputs", "size(terms) AS length", "explode(terms) AS term"
    )
    argmax_expr = (
        "min(struct(-(prior + length * unseen + evidence), category)).category"
    )
    predictions = (
        null_safe_join(terms, model.evidence, ["term"])
        .groupBy("_inputs", "length", "category")
        .agg(F.sum("evidence").alias("evidence"))
        .join(model.categories, "category")
        .groupBy("_inputs")
        .agg(expr(argmax_expr).alias("predicted_category"))
    )
    predicted = null_safe_join(keyed, predictions, ["_inputs"], "left").drop("_inputs")
    return predicted.fillna(model.commonest, "predicted_category")


def impute_food_category(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the food category from the suspected foods, to shrink the marts' 'Unknown' group.

    Recent outbreaks are scored even if already labelled, so model accuracy can be evaluated.
    """
    feeds = Feeds(spark, data_dir)
    has_food = is_non_empty("food_vehicle")
    is_labelled = ~col("food_category").isin("", UNKNOWN_FOOD)
    is_training = (is_labelled & (col("outbreak_year") < first_scored_year)).eqNullSafe(
        True
    )
    training = feeds.outbreaks().filter(has_food & is_training)
    outbreaks, model = feeds.number_while(
        lambda: fit_food_category(training), "outbreak_year", "food_category", *_INPUTS
    )
    predicted = with_predicted_category(
        outbreaks.filter(has_food & ~is_training), model
    )
    return predicted.select("outbreak_id", "food_category", "predicted_category")
