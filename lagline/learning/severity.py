"""Predict the probability that a recall is Class I (most severe) from its text alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from lagline.functions.text import distinct_words
from lagline.learning import FIRST_SCORED_YEAR
from lagline.learning.logistic import (
    LogisticModel,
    TermList,
    fit_logistic,
    with_probability,
)
from lagline.operators.execution import materialize_lookup
from lagline.operators.grouping import null_safe_join
from lagline.plans.feeds import Feeds
from lagline.plans.staging import RECALL_DATE
from lagline.schemas import RECALL_CLASSES

_TEXTS = ("reason_for_recall", "product_description")
# Product descriptions are mostly brand and packaging, so their words are regularized more strongly.
_TERM_LISTS = (TermList("reason_words"), TermList("product_words", value=0.1))


def _with_words(recalls: DataFrame) -> DataFrame:
    word_arrays = (distinct_words(coalesce(column, lit(""))) for column in _TEXTS)
    return recalls.withColumns(
        {spec.column: words for spec, words in zip(_TERM_LISTS, word_arrays)}
    )


def fit_severity(recalls: DataFrame) -> LogisticModel:
    """Fit the severity model on staged recalls that have a valid classification.

    Products recalled on the same day for the same reason are classified together, sometimes
    hundreds at once, so their sample weights are normalized to sum to 1.
    """
    labelled = recalls.filter(col("classification").isin(*RECALL_CLASSES)).selectExpr(
        *_TEXTS,
        "is_high_severity AS label",
        f"xxhash64({RECALL_DATE}, lower(coalesce(reason_for_recall, ''))) AS notice",
    )
    weights = labelled.groupBy("notice").agg(expr("1 / count(*) AS weight"))
    examples = _with_words(
        null_safe_join(labelled, materialize_lookup(weights), ["notice"])
    )
    return fit_logistic(examples, _TERM_LISTS, penalty=5.0)


def score_severity(recalls: DataFrame, model: LogisticModel) -> DataFrame:
    """Add each recall's predicted `probability` of being Class I."""
    return with_probability(_with_words(recalls), model).select(
        *recalls.columns, "probability"
    )


def predict_high_severity(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Estimate from a recall's text how likely it is to be Class I, before it is classified."""
    recalls = Feeds(spark, data_dir).spread_recalls()
    year = col("recall_year")
    model = fit_severity(recalls.filter(year < first_scored_year))
    return score_severity(recalls.filter(year >= first_scored_year), model).select(
        "recall_number",
        RECALL_DATE,
        "classification",
        "reason_for_recall",
        "probability",
    )
