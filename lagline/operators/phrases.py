"""Whole-word phrase matching against a vocabulary of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    lower,
    when,
)

from lagline.functions.text import contains_phrase, distinct_words
from lagline.operators.execution import materialize_lookup
from lagline.operators.grouping import get_first_rows, null_safe_join


def select_phrase_anchors(phrases: DataFrame) -> DataFrame:
    """Return each distinct lower-case `phrase` with its `anchor`, its rarest word across phrases.

    The anchor serves as a join key: any text that contains the phrase also contains its anchor.
    Phrases with no words get an empty string as their anchor.
    """
    words_df = (
        phrases.select("phrase")
        .distinct()
        .withColumn("anchor", explode_outer(distinct_words("phrase")))
        .fillna("", "anchor")
    )
    counts_df = words_df.groupBy("anchor").agg(count("*").alias("uses"))
    anchors_df = get_first_rows(
        null_safe_join(words_df, counts_df, ["anchor"]), ["phrase"], ["uses", "anchor"]
    )
    return materialize_lookup(anchors_df.drop("uses"))


def tag_phrases(df: DataFrame, text_col: str, anchors_df: DataFrame) -> DataFrame:
    """Return each row once with a null `phrase`, plus once per phrase found in `text_col`."""
    words = coalesce(distinct_words(text_col), array())
    keep_condition = (
        when(isnull("phrase"), isnull("anchor"))
        .when(col("phrase") == col("anchor"), True)
        .otherwise(contains_phrase(lower(text_col), "phrase"))
    )
    return (
        df.withColumn("anchor", explode(concat(words, expr("array('', NULL)"))))
        .join(anchors_df, "anchor", "left")
        .filter(keep_condition)
        .drop("anchor")
    )
