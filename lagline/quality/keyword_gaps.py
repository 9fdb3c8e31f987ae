"""Reports for maintaining the keyword map: coverage gaps and usage of each mapping row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    length,
    lower,
    posexplode,
)

from lagline.functions.text import LETTERS, distinct_words, list_entries
from lagline.operators.execution import materialize
from lagline.operators.grouping import union_by_name
from lagline.operators.keywords import KeywordTable
from lagline.plans.feeds import Feeds
from lagline.plans.matching import PathogenMap
from lagline.schemas import MAPPING_COLUMNS


def find_unmapped_entries(outbreaks: DataFrame, pathogens: PathogenMap) -> DataFrame:
    """Return pathogen list entries that match no keyword, with outbreak and illness totals."""
    pathogen_lists = outbreaks.groupBy("pathogen_raw", "outbreak_year").agg(
        count("*").alias("outbreaks"), F.sum("illnesses").alias("illnesses")
    )
    entries = (
        pathogen_lists.withColumn("pathogen", explode(list_entries("pathogen_raw")))
        .groupBy("pathogen")
        .agg(
            F.sum("outbreaks").alias("outbreaks"),
            F.sum("illnesses").alias("total_illnesses"),
            F.min("outbreak_year").alias("first_year"),
            F.max("outbreak_year").alias("last_year"),
        )
    )
    keyword_column = "pathogen_keyword"
    tagged_df = pathogens.tag(
        entries, "pathogen", keyword_column, [keyword_column], keep_untagged=True
    )
    return tagged_df.filter(col(keyword_column).isNull()).drop(keyword_column)


def unmapped_pathogens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outbreak pathogens that are missing from the keyword map and so can never be matched."""
    feeds = Feeds(spark, data_dir)
    return find_unmapped_entries(feeds.outbreaks(), feeds.pathogens)


def _count_reasons(recalls: DataFrame) -> DataFrame:
    """Count `recalls` per distinct reason, since reason text is heavily duplicated."""
    with_reason = recalls.filter("reason_for_recall IS NOT NULL")
    return with_reason.groupBy("reason_for_recall").agg(count("*").alias("recalls"))


def _explode_halves(text_column: str) -> Column:
    """Explode text into a prefix and a suffix row, sized as the halves of a word of `length`."""
    prefix_length = "int(length DIV 2)"
    halves = f"array(left({text_column}, {prefix_length}), right({text_column}, length - {prefix_length}))"
    return posexplode(expr(halves)).alias("side", "half")


def find_misspelled_keywords(recalls: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find words at edit distance 1 from a keyword, in reasons that don't contain that keyword.

    A single edit leaves one half of the keyword intact, so the halves serve as join keys.
    """
    keywords = mapping.select(lower("fda_keyword").alias("keyword"))
    keywords = keywords.filter(col("keyword").rlike(rf"^{LETTERS}\z"))
    reasons = KeywordTable(keywords).with_labels(
        _count_reasons(recalls), "reason_for_recall", "keyword", "keyword", "held"
    )
    words = (
        reasons.withColumn("word", explode(distinct_words("reason_for_recall")))
        .groupBy("word", "held")
        .agg(F.sum("recalls").alias("recalls"))
        .withColumn(
            "length", expr("explode(sequence(length(word) - 1, length(word) + 1))")
        )
        .select("*", _explode_halves("word"))
    )
    targets = keywords.distinct().withColumn("length", length("keyword"))
    return (
        words.join(
            targets.select("*", _explode_halves("keyword")), ["length", "side", "half"]
        )
        .filter("levenshtein(word, keyword) = 1 AND NOT array_contains(held, keyword)")
        .filter("side = 0 OR NOT startswith(word, left(keyword, int(length DIV 2)))")
        .groupBy("keyword", "word")
        .agg(F.sum("recalls").alias("recalls"))
    )


def keyword_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled pathogen names in recall reasons that literal keyword matching misses."""
    feeds = Feeds(spark, data_dir)
    return find_misspelled_keywords(feeds.recalls(), feeds.table("pathogen_mapping"))


def find_frequent_terms(
    recalls: DataFrame, pathogens: PathogenMap, min_percent: float = 1
) -> DataFrame:
    """Find words of four or more letters in at least `min_percent` of unmapped recalls' reasons.

    The counts are exact: partial aggregation already keeps the shuffle as small as a sketch would.
    """
    tagged_df = pathogens.tag_recalls(_count_reasons(recalls), keep_untagged=True)
    terms = array_append(distinct_words("reason_for_recall", r"\p{L}{4,}"), "")
    counts = materialize(
        tagged_df.filter("pathogen_keyword IS NULL")
        .withColumn("word", explode(terms))
        .groupBy("word")
        .agg(F.sum("recalls").alias("estimated_recalls"))
    )
    # Every reason gets an empty-string sentinel, so its count is the number of unmapped recalls.
    total = counts.filter("word = ''").select("estimated_recalls").scalar()
    return counts.withColumn("unmapped_recalls", total).filter(
        f"word <> '' AND estimated_recalls * 100 >= unmapped_recalls * {min_percent}"
    )


def frequent_unmapped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms in recall reasons that match no keyword."""
    feeds = Feeds(spark, data_dir)
    return find_frequent_terms(feeds.recalls(), feeds.pathogens)


def keyword_map_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tagged outbreaks, tagged recalls and matches for each keyword map row."""
    feeds = Feeds(spark, data_dir)
    outbreaks = feeds.pathogens.tag_outbreaks(feeds.cohorts(), MAPPING_COLUMNS)
    recalls = feeds.pathogens.tag_recalls(feeds.recalls(), MAPPING_COLUMNS)
    matches = feeds.matched_cohorts(*MAPPING_COLUMNS)
    usage_df = union_by_name(
        feeds.pathogens.table,
        outbreaks.selectExpr(*MAPPING_COLUMNS, "outbreaks"),
        recalls.selectExpr(*MAPPING_COLUMNS, "1 AS recalls"),
        matches.selectExpr(*MAPPING_COLUMNS, "outbreaks AS matches"),
    )
    totals = (F.sum(name).alias(name) for name in ("outbreaks", "recalls", "matches"))
    return usage_df.groupBy(*MAPPING_COLUMNS).agg(*totals).fillna(0)
