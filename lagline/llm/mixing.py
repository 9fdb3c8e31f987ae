"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's target is first filled with full copies of all its documents. For the remainder, every
document gets an inclusion probability, and those whose probability reaches 1 always get an extra
copy. The others are ranked by the odds of a uniform draw divided by their inclusion odds, and the
sample is a prefix of that ranking. The sample size is fixed in advance, in the unit of the targets,
so unlike Bernoulli sampling it can't miss the target by more than half a document.

Only ranks and sizes are sorted. This yields one cutoff per source that each document's rank is
compared with, so no text is shuffled as long as there are few enough sources to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    sign,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lagline.llm.frames import (
    join_to_group,
    materialize,
    unwrap_row,
    wrap_row,
    with_position,
    with_exclusive_prefix_sums,
)

# Sort key for Pareto sampling. The columns after the odds ratio are only tie-breakers.
_RANK_COLUMNS = ("odds_ratio", "draw", "row_id")


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_position(sources, [], [col("source").asc_nulls_last()])
    weight_index = (col("position") % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def _levels(
    demands: DataFrame, group_keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Find each group's water-filling `level`, where `least(cap, level * weight)` sums to `budget`.

    Rows saturate in order of cap / weight. Assuming that any prefix of them is saturated gives a
    lower bound on the true level, so the true level is the maximum over all prefixes.
    """
    order = [try_divide("cap", "weight").asc_nulls_last()]
    prefix_sums = with_exclusive_prefix_sums(
        demands, group_keys, order, capped="cap", spent="weight"
    )
    totals = demands.groupBy(*group_keys).agg(F.sum("weight").alias("all_weight"))
    level = expr(
        "max(try_divide(budget - capped, all_weight - spent)) FILTER (WHERE weight > 0)"
    )
    groups = join_to_group(prefix_sums, totals, group_keys).groupBy(
        *group_keys, *extra_columns
    )
    return groups.agg(coalesce(level, lit(0.0)).alias("level"))


def _compute_source_targets(
    size_totals: DataFrame, weights: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Compute each source's `source_size`, `target` and number of `whole` copies in the target."""
    source_weights = weights.select("source", col("weight").cast("double"))
    sources = materialize(
        size_totals.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("mass").alias("source_size"),
            expr("greatest(max(weight), 0) AS weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limits = {
        "cap": col("source_size") * float(max_copies),
        "budget": lit(total_share * total),
    }
    demands = sources.withColumns(limits)
    return (
        join_to_group(demands, _levels(demands, []), [])
        .selectExpr("source", "source_size", "least(cap, level * weight) AS target")
        .withColumn(
            "whole", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
    )


def _build_sampling_plans(
    size_totals: DataFrame, targets: DataFrame, sampling_weight: Column
) -> DataFrame:
    """Add to each target the `budget` left after full copies and the `level` that allocates it.

    A document's probability of an extra copy is that level times its sampling weight, capped at 1.
    """
    demands = join_to_group(size_totals, targets, ["source"]).withColumns(
        {
            "budget": expr("target - whole * source_size"),
            "cap": col("mass"),
            "weight": col("mass") * sampling_weight,
        }
    )
    return _levels(demands, ["source"], *targets.columns[1:], "budget")


def _with_inclusion_odds(
    df: DataFrame, plans: DataFrame, sampling_weight: Column
) -> DataFrame:
    """Join each row to its source's plan and add its inclusion `probability` and `odds_ratio`."""
    probability = least(col("level") * sampling_weight, lit(1.0))
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    ratio = try_divide(uniform * (1 - probability), (1 - uniform) * probability)
    odds = {"probability": probability, "odds_ratio": coalesce(ratio, lit(math.inf))}
    return join_to_group(df, plans, ["source"]).withColumns(odds)


def _with_rank_cutoffs(
    plans: DataFrame, df: DataFrame, sampling_weight: Column
) -> DataFrame:
    """Add `cut` to each plan: the rank of the source's last sampled row, or null if it has none."""
    candidates = _with_inclusion_odds(df, plans, sampling_weight)
    ranked = with_exclusive_prefix_sums(
        candidates, ["source"], _RANK_COLUMNS, ahead="size"
    )
    within_budget = expr("probability > 0 AND ahead + size / 2 <= budget")
    return ranked.groupBy(*plans.columns).agg(
        F.max(when(within_budget, struct(*_RANK_COLUMNS))).alias("cut")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: float = 2.0,
    size: Column | None = None,
    size_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, along with its sampling statistics.

    A budget of `total_share` times the corpus size is split by each source's `weight` in `weights`.
    Targets are capped at `max_copies` times the source size, and the excess is redistributed to the
    other sources. `size` defaults to the word count; with a size of 1 the sample has a fixed number
    of documents. Inclusion probabilities grow with size to the power of `size_bias`.

    The added columns are `size`, `source_size`, `target`, `probability` and `copies`; they replace
    any of the same name. Null is treated as a regular source, and a source without a positive
    weight gets no copies. A null or empty text has size 0 and gets only its source's full copies.
    Draws depend only on `seed`, `doc_id` and `text`, so they are deterministic; duplicate rows are
    ranked consecutively and sampled individually. Empty input gives empty output.
    """
    if total_share < 0 or max_copies < 0:
        raise ValueError("The total share and the number of copies can't be negative")
    sized_docs = materialize(
        documents.select(
            wrap_row(),
            monotonically_increasing_id().alias("row_id"),
            "source",
            greatest(word_count() if size is None else size, lit(0))
            .cast("long")
            .alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        )
    )
    size_totals = materialize(
        sized_docs.groupBy("source", "size").agg(F.sum("size").alias("mass"))
    )
    targets = _compute_source_targets(size_totals, weights, total_share, max_copies)
    sampling_weight = F.pow(greatest("size", lit(1)), size_bias) * sign("size")
    plans = _build_sampling_plans(size_totals, targets, sampling_weight)
    plans = _with_rank_cutoffs(plans, sized_docs.drop("row"), sampling_weight)
    is_sampled = (struct(*_RANK_COLUMNS) <= col("cut")).eqNullSafe(True)
    copies = col("whole").cast("int") + is_sampled.cast("int")
    result = _with_inclusion_odds(sized_docs, plans, sampling_weight).withColumn(
        "copies", copies
    )
    return unwrap_row(result, "size", "source_size", "target", "probability", "copies")


def resample(
    documents: DataFrame, weights: DataFrame, size: Column | None = None, **mix_options
) -> DataFrame:
    """Return each document unchanged, repeated by the number of copies `mix_sources` assigns it."""
    size = word_count() if size is None else size
    wrapped = documents.select(
        wrap_row(), "doc_id", "text", "source", size.alias("size")
    )
    mixed = mix_sources(wrapped, weights, size=col("size"), **mix_options)
    return mixed.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")
