"""Silver: each outbreak linked to the first recall that names its pathogen within the horizon.

The feeds share no key, and pairing them up grows with the product of their sizes. But outbreaks
are dated by month, so all that one can ask of the recalls is: which came first, for this pathogen,
from this month on? The answers form the *recall calendar*, whose size depends on the number of
months and pathogens alone. Outbreaks look their month up in it, and no pair is ever formed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, sort_array, struct

from lagline.operators.execution import materialize_lookup
from lagline.operators.grouping import get_first_rows, null_safe_join, sort_key
from lagline.operators.horizon import (
    get_candidates_per_window,
    get_first_per_window,
    filter_to_earliest_days,
    explode_windows,
)
from lagline.operators.keywords import KeywordTable
from lagline.plans.lag_measures import count_outbreaks
from lagline.plans.staging import IS_HIGH_SEVERITY, RECALL_DATE
from lagline.schemas import HARM_COLUMNS, MAPPING_COLUMNS

HORIZON_DAYS = 180

# Which of an outbreak's candidate recalls wins. Beyond date and number, this only settles ties.
MATCH_ORDER = (
    RECALL_DATE,
    "recall_number",
    "pathogen_category",
    "pathogen_keyword",
    "fda_keyword",
    "classification",
    "reason_for_recall",
    "recalling_firm",
    "product_description",
)

OUTBREAK_FACTS = (
    "outbreak_date",
    "outbreak_year",
    "outbreak_month",
    "state",
    "pathogen_raw",
    "food_category",
    *HARM_COLUMNS,
)

DAYS_TO_RECALL = f"bigint(datediff({RECALL_DATE}, outbreak_date)) AS days_to_recall"

_PATHOGEN_KEY = "pathogen_keyword"


class PathogenMap(KeywordTable):
    """The keyword map, which knows each pathogen's name in either feed."""

    def tag_outbreaks(
        self,
        rows: DataFrame,
        labels: Sequence[str] = (_PATHOGEN_KEY,),
        keep_untagged: bool = False,
    ) -> DataFrame:
        """Each outbreak once per distinct `labels` of the map rows whose pathogen it names."""
        return self.tag(rows, "pathogen_raw", _PATHOGEN_KEY, labels, keep_untagged)

    def tag_recalls(
        self,
        rows: DataFrame,
        labels: Sequence[str] = (_PATHOGEN_KEY,),
        keep_untagged: bool = False,
    ) -> DataFrame:
        """Each recall once per distinct `labels` of the map rows whose keyword its reason names."""
        return self.tag(rows, "reason_for_recall", "fda_keyword", labels, keep_untagged)

    def list_for_outbreaks(self, rows: DataFrame) -> DataFrame:
        """The outbreaks with `pathogens`, the sorted list of the mapped pathogens they name."""
        return self.with_labels(
            rows, "pathogen_raw", _PATHOGEN_KEY, _PATHOGEN_KEY, "pathogens"
        )

    def list_for_recalls(self, rows: DataFrame) -> DataFrame:
        """The recalls with `recalled_for`, the sorted list of the pathogens behind their reason."""
        return self.with_labels(
            rows, "reason_for_recall", "fda_keyword", _PATHOGEN_KEY, "recalled_for"
        )

    def offers(
        self, recalls: DataFrame, *columns: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """The recalls tagged with their pathogens, and cut down to what matching needs.

        That is as much of the match order as decides those `columns`; the rest isn't even read.
        """
        order = MATCH_ORDER[: 1 + max(map(MATCH_ORDER.index, columns), default=0)]
        needed = list(dict.fromkeys([*order, _PATHOGEN_KEY, *keep]))
        labels = [name for name in MAPPING_COLUMNS if name in needed]
        return self.tag_recalls(recalls, labels).selectExpr(*needed)

    def monthly_totals(self, outbreaks: DataFrame, *keys: str) -> DataFrame:
        """Dated outbreaks counted, with their harm, by month, pathogen and further keys."""
        tagged = self.tag_outbreaks(outbreaks)
        return count_outbreaks(tagged, "outbreak_date", _PATHOGEN_KEY, *keys).filter(
            "outbreak_date IS NOT NULL"
        )


def explode_recall_windows(
    recalls: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Each recall once for every `outbreak_date` in whose window it lies."""
    return explode_windows(recalls, RECALL_DATE, horizon_days, "outbreak_date")


def select_first_recalls(offers: DataFrame, *keys: str) -> DataFrame:
    """The winning offer per `outbreak_date`, pathogen and further keys."""
    order = _match_order_columns(offers)
    return get_first_per_window(
        offers, [_PATHOGEN_KEY, *keys], order, HORIZON_DAYS, "outbreak_date"
    )


def build_recall_calendar(
    offers: DataFrame, scope: Sequence[str] = (), horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """One row per `outbreak_date`, listing the pathogens recalled in its window, best recall first.

    `ranked_pathogens` and `ranked_recalls` have at most one entry per pathogen of the map.
    """
    order = _match_order_columns(offers)
    month = [*scope, "outbreak_date"]
    keys = [*scope, _PATHOGEN_KEY]
    if set(order) > {RECALL_DATE, _PATHOGEN_KEY}:
        offers = filter_to_earliest_days(offers, keys, RECALL_DATE)
    contenders = get_candidates_per_window(
        offers, keys, order, horizon_days, "outbreak_date"
    )
    entry = struct(sort_key(order), struct(*order).alias("recall"))
    ranked = sort_array(collect_list(entry))["recall"]
    # One shuffle by month serves both aggregations.
    return (
        get_first_rows(contenders.repartition(*month), [*month, _PATHOGEN_KEY], order)
        .groupBy(*month)
        .agg(
            ranked[_PATHOGEN_KEY].alias("ranked_pathogens"),
            ranked.alias("ranked_recalls"),
        )
    )


def get_calendar_candidates(calendar: DataFrame) -> DataFrame:
    """The offers that made it into a calendar; with further ones, they give its successor."""
    return calendar.select(inline("ranked_recalls"))


def _match_order_columns(offers: DataFrame) -> list[str]:
    columns = offers.columns
    return [name for name in MATCH_ORDER if name in columns]


def look_up_recall(
    listed: DataFrame,
    calendar: DataFrame,
    output: str = "recall",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Outbreaks that list their `pathogens`, with their winning recall as the struct `output`."""
    keys = [name for name in calendar.columns if name in listed.columns]
    # Most outbreaks name one pathogen, and are spared the intersection.
    best = """if(size(pathogens) = 1, pathogens[0],
                 get(array_intersect(ranked_pathogens, pathogens), 0))"""
    place = f"explode(array(int(array_position(ranked_pathogens, {best})))) AS place"
    placed = null_safe_join(listed, calendar, keys, "left").selectExpr("*", place)
    return placed.filter("true" if keep_unmatched else "place > 0").selectExpr(
        *listed.columns, f"get(ranked_recalls, place - 1) AS {output}"
    )


def unpack_recall(looked_up: DataFrame) -> DataFrame:
    """Replace the struct `recall` with its columns and `days_to_recall`."""
    return looked_up.selectExpr("* EXCEPT (recall)", "recall.*").selectExpr(
        "*", DAYS_TO_RECALL
    )


def match_to_calendar(
    outbreaks: DataFrame,
    calendar: DataFrame,
    pathogens: PathogenMap,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Outbreaks or cohorts with `days_to_recall` and what the calendar holds of their recall.

    Those without a recall are left out, unless `keep_unmatched` asks for them with nulls.
    """
    listed = pathogens.list_for_outbreaks(outbreaks)
    return unpack_recall(
        look_up_recall(listed, calendar, keep_unmatched=keep_unmatched)
    )


def materialize_calendar(
    recalls: DataFrame, pathogens: PathogenMap, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """The calendar of whole recalls. Stored, it has a known size, so outbreaks aren't shuffled."""
    offers = pathogens.offers(recalls, *MATCH_ORDER)
    return materialize_lookup(build_recall_calendar(offers, horizon_days=horizon_days))


def match_recalls(
    outbreaks: DataFrame,
    recalls: DataFrame,
    pathogens: PathogenMap,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """The silver model: each numbered outbreak that has a recall, with the first and its lag."""
    calendar = materialize_calendar(recalls, pathogens, horizon_days)
    return select_silver_columns(
        match_to_calendar(outbreaks, calendar, pathogens), "outbreak_id"
    )


def select_silver_columns(matches: DataFrame, *leading: str) -> DataFrame:
    """The published columns of full matches, after the `leading` ones."""
    return matches.selectExpr(
        *leading,
        *OUTBREAK_FACTS,
        "recall_number",
        RECALL_DATE,
        "recalling_firm",
        "classification",
        f"{IS_HIGH_SEVERITY} AS is_high_severity",
        "product_description",
        "reason_for_recall",
        "pathogen_category",
        "days_to_recall",
    )


def aggregate_recall_days(recalls: DataFrame, pathogens: PathogenMap) -> DataFrame:
    """Per map row and window, its `days` with recalls: how many, and the least of their numbers."""
    daily = (
        pathogens.tag_recalls(recalls, MAPPING_COLUMNS)
        .groupBy(RECALL_DATE, *MAPPING_COLUMNS)
        .agg(
            count("*").alias("recalls"),
            F.min("recall_number").alias("first_recall_number"),
        )
    )
    days = collect_list(struct(RECALL_DATE, "recalls", "first_recall_number")).alias(
        "days"
    )
    return (
        explode_recall_windows(daily)
        .groupBy("outbreak_date", *MAPPING_COLUMNS)
        .agg(days)
    )


def join_recall_days(
    outbreaks: DataFrame, windows: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Every day with a candidate recall, per numbered outbreak and map row, from `recall_days`."""
    return (
        pathogens.tag_outbreaks(outbreaks, MAPPING_COLUMNS)
        .join(windows, ["outbreak_date", *MAPPING_COLUMNS])
        .selectExpr("*", "inline(days)")
        .selectExpr(
            "outbreak_id",
            _PATHOGEN_KEY,
            "fda_keyword",
            RECALL_DATE,
            "pathogen_category",
            DAYS_TO_RECALL,
            "recalls",
            "first_recall_number",
        )
    )
