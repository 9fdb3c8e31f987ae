"""Match quality diagnostics. Matches are based only on a shared pathogen and a time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from lagline.operators.execution import create_local_df, materialize_lookup, materialize
from lagline.operators.grouping import null_safe_join, union_by_name
from lagline.plans import lag_measures as lag
from lagline.plans.feeds import Feeds
from lagline.plans.matching import (
    DAYS_TO_RECALL,
    PathogenMap,
    explode_recall_windows,
    look_up_recall,
    match_to_calendar,
    unpack_recall,
)
from lagline.plans.staging import RECALL_DATE

HORIZONS = (30, 60, 90, 180, 365)
YEAR_SHIFTS = (-2, -1, 0, 1, 2)

# Outbreaks with the same values for these keys have the same candidate recalls.
_CANDIDATE_KEYS = ("outbreak_date", "pathogens")


def outcomes_by_year(match_results: DataFrame) -> DataFrame:
    """Count outbreaks by year and match outcome. The input must include unmatched outbreaks."""
    outcome_sql = """CASE WHEN outbreak_date IS NULL THEN 'no_date'
                      WHEN size(pathogens) = 0 THEN 'unmapped_pathogen'
                      WHEN days_to_recall IS NULL THEN 'no_recall'
                      ELSE 'matched' END AS outcome"""
    year_total = F.sum("outbreaks").over(Window.partitionBy("outbreak_year"))
    return (
        match_results.groupBy("outbreak_year", expr(outcome_sql))
        .agg(F.sum("outbreaks").alias("outbreaks"), *lag.totals("illnesses"))
        .withColumn("share_of_year", col("outbreaks") / year_total)
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many outbreaks are excluded from the marts each year, and why."""
    return outcomes_by_year(Feeds(spark, data_dir).matched_cohorts(keep_unmatched=True))


def aggregate_recall_windows(recalls: DataFrame, pathogens: PathogenMap) -> DataFrame:
    """Return recall and firm counts and the first two recall days per window and pathogen set.

    Each firm is counted once per match window, under the union of its recalls' pathogens in that
    window. This makes counts additive across pathogen sets, so an exact distinct count does not
    require collecting a list of firms per outbreak.
    """
    daily_firm_counts = materialize(
        pathogens.list_for_recalls(recalls)
        .filter("size(recalled_for) > 0")
        .groupBy(RECALL_DATE, "recalled_for", "recalling_firm")
        .count()
    )
    daily_counts = daily_firm_counts.groupBy(RECALL_DATE, "recalled_for").agg(
        F.sum("count").alias("recalls")
    )
    firm_counts = (
        explode_recall_windows(daily_firm_counts.dropna(subset="recalling_firm"))
        .withColumn("pathogen", explode("recalled_for"))
        .groupBy("recalling_firm", "outbreak_date")
        .agg(sort_array(collect_set("pathogen")).alias("recalled_for"))
        .groupBy("outbreak_date", "recalled_for")
        .agg(count("*").alias("firms"))
    )
    return (
        union_by_name(
            explode_recall_windows(daily_counts).selectExpr(
                "*", f"struct({DAYS_TO_RECALL}, recalls) AS day"
            ),
            firm_counts,
        )
        .groupBy("outbreak_date", "recalled_for")
        .agg(
            F.sum("recalls").alias("recalls"),
            F.sum("firms").alias("firms"),
            F.slice(sort_array(collect_list("day")), 1, 2).alias("days"),
        )
    )


def summarize_candidates(outbreaks: DataFrame, window_stats: DataFrame) -> DataFrame:
    """Return candidate counts, ties and runner-up gap per matched month and `pathogens` array."""
    stats_by_pathogen = window_stats.withColumn("pathogen", explode("recalled_for"))
    # When two arrays share several pathogens, keep only the first to avoid double counting.
    candidates = (
        outbreaks.select(*_CANDIDATE_KEYS)
        .distinct()
        .withColumn("pathogen", explode("pathogens"))
        .join(stats_by_pathogen, ["outbreak_date", "pathogen"])
        .filter("pathogen <= array_min(array_intersect(pathogens, recalled_for))")
    )
    # Explode to one row per day plus a null-day row for the totals, so that the collected array
    # has at most one element per day.
    totals_and_days = candidates.selectExpr(
        "*", "explode(concat(days, array(NULL))) AS day"
    )
    days_sql = (
        "sort_array(collect_list(if(lag IS NULL, NULL, struct(lag, tied)))) AS days"
    )
    return (
        totals_and_days.groupBy(
            *_CANDIDATE_KEYS, col("day.days_to_recall").alias("lag")
        )
        .agg(
            expr("sum(if(day IS NULL, recalls, 0)) AS recalls"),
            expr("sum(if(day IS NULL, firms, 0)) AS firms"),
            F.sum("day.recalls").alias("tied"),
        )
        .groupBy(*_CANDIDATE_KEYS)
        .agg(
            F.sum("recalls").alias("recalls"),
            F.sum("firms").alias("firms"),
            expr(days_sql),
        )
        .selectExpr(
            *_CANDIDATE_KEYS,
            "days[0].lag AS days_to_recall",
            "recalls AS candidate_recalls",
            "firms AS candidate_firms",
            "days[0].tied AS tied_recalls",
            "get(days, 1).lag - days[0].lag AS days_to_runner_up",
        )
    )


def match_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each match's ambiguity from the other candidate recalls in its window."""
    feeds = Feeds(spark, data_dir)
    pathogens = feeds.pathogens

    def build_candidate_stats() -> DataFrame:
        cohorts = pathogens.list_for_outbreaks(feeds.cohorts())
        return materialize_lookup(
            summarize_candidates(
                cohorts, aggregate_recall_windows(feeds.recalls(), pathogens)
            )
        )

    outbreaks, candidate_stats = feeds.number_while(build_candidate_stats)
    outbreak_keys = pathogens.list_for_outbreaks(outbreaks).select(
        "outbreak_id", *_CANDIDATE_KEYS
    )
    return null_safe_join(outbreak_keys, candidate_stats, _CANDIDATE_KEYS).drop(
        *_CANDIDATE_KEYS
    )


def match_horizon_sensitivity(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Report how match counts and lags vary with the length of the match window.

    The first recall is the same for any horizon that includes it, so matching runs only once, at
    the maximum horizon.
    """
    feeds = Feeds(spark, data_dir)
    calendar = feeds.calendar("pathogen_category", horizon_days=max(horizons))
    matches = match_to_calendar(feeds.cohorts(), calendar, feeds.pathogens)
    return (
        lag.count_outbreaks_by_lag(matches, "pathogen_category")
        .withColumn("horizon_days", explode(lit(list(horizons)).cast("array<bigint>")))
        .filter("days_to_recall <= horizon_days")
        .groupBy("horizon_days", "pathogen_category")
        .agg(lag.matched_outbreaks(), lag.mean_days(), lag.median_days())
    )


def shifted_matches(
    cohorts: DataFrame, calendar: DataFrame, year_shifts: Sequence[int]
) -> DataFrame:
    """Shift outbreak dates by each of `year_shifts` and return the match rate and lag per shift."""
    shift_col = explode(lit(list(year_shifts)).cast("array<bigint>")).alias(
        "shift_years"
    )
    shifted_cohorts = (
        cohorts.filter("outbreak_date IS NOT NULL AND size(pathogens) > 0")
        .select("*", shift_col)
        .withColumn(
            "outbreak_date", expr("add_months(outbreak_date, int(12 * shift_years))")
        )
    )
    matches = unpack_recall(
        look_up_recall(shifted_cohorts, calendar, keep_unmatched=True)
    )
    zero_rows = [(shift, 0) for shift in year_shifts]
    zero_counts = create_local_df(
        cohorts.sparkSession, zero_rows, "shift_years bigint, outbreaks bigint"
    )
    return (
        union_by_name(
            matches.select("shift_years", "outbreaks", "days_to_recall"), zero_counts
        )
        .groupBy("shift_years")
        .agg(*lag.match_rate_and_lag_metrics("eligible_outbreaks"))
    )


def match_placebo_baseline(
    spark: SparkSession, data_dir: str, year_shifts: Sequence[int] = YEAR_SHIFTS
) -> DataFrame:
    """Estimate the lag expected by chance with a placebo test that shifts outbreak years."""
    feeds = Feeds(spark, data_dir)
    cohorts = feeds.pathogens.list_for_outbreaks(feeds.cohorts())
    return shifted_matches(cohorts, feeds.calendar(), year_shifts)


def count_matches_per_recall(matches: DataFrame) -> DataFrame:
    """Aggregate the outbreaks matched to each recall.

    At most one recall is matched per pathogen and month, which bounds the unpartitioned window.
    """
    total_matches = F.sum("outbreaks").over(Window.partitionBy())
    return (
        matches.groupBy("recall_number", RECALL_DATE)
        .agg(
            F.sum("outbreaks").alias("outbreaks"),
            count_distinct("state").alias("states"),
            *lag.totals("illnesses"),
            *lag.min_max_days(),
        )
        .withColumn("share_of_matches", col("outbreaks") / total_matches)
    )


def recall_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many outbreaks match each recall, to detect overcounting."""
    return count_matches_per_recall(
        Feeds(spark, data_dir).matched_cohorts("recall_number", "state")
    )


def count_prior_outbreaks(
    outbreaks: DataFrame, recalls: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Count the outbreaks in each recall's lookback window per pathogen, using monthly totals."""
    recall_keys = ["recall_number", RECALL_DATE, "pathogen_keyword"]
    distinct_recalls = pathogens.tag_recalls(recalls).select(*recall_keys).distinct()
    monthly_totals = materialize_lookup(pathogens.monthly_totals(outbreaks))
    return (
        explode_recall_windows(distinct_recalls)
        .join(monthly_totals, ["outbreak_date", "pathogen_keyword"], "left")
        .withColumn(
            "gap", when(col("outbreaks") > 0, datediff(RECALL_DATE, "outbreak_date"))
        )
        .groupBy(*recall_keys)
        .agg(
            expr("coalesce(sum(outbreaks), 0) AS prior_outbreaks"),
            expr("sum(illnesses) AS prior_illnesses"),
            expr("bigint(min(gap)) AS days_since_outbreak"),
        )
    )


def recall_prior_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outbreaks preceding each pathogen recall, including recalls with none."""
    feeds = Feeds(spark, data_dir)
    return count_prior_outbreaks(feeds.cohorts(), feeds.recalls(), feeds.pathogens)
