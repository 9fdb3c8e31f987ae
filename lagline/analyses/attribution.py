"""Attribute each pathogen's illnesses to foods using expectation-maximization (EM).

Each outbreak's illnesses are split among its suspected foods in proportion to their weights, and
each food's total becomes its next weight. Outbreaks with the same foods split identically, so they
are pre-aggregated by food set (the `menu` column) and EM runs on those aggregates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from lagline.functions.text import list_entries
from lagline.operators.execution import materialize
from lagline.operators.grouping import null_safe_join, union_by_name
from lagline.plans.feeds import Feeds
from lagline.plans.lag_measures import count_outbreaks

ITERATIONS = 20
# Pathogens with at most this many (food set, food) entries are processed in a single task.
ENTRIES_PER_TASK = 2_000_000

_FOOD_KEYS = ["pathogen_keyword", "food"]


def attribute_illnesses(
    tagged_outbreaks: DataFrame,
    iterations: int = ITERATIONS,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return the outbreak count and attributed illnesses for each pathogen and food."""
    valid_outbreaks = tagged_outbreaks.select(
        "pathogen_keyword", "food_vehicle", "illnesses"
    ).filter("illnesses > 0 AND food_vehicle <> ''")
    vehicle_counts = count_outbreaks(
        valid_outbreaks, "pathogen_keyword", "food_vehicle"
    )
    foods = sort_array(list_entries("food_vehicle")).alias("foods")
    entries = materialize(
        count_outbreaks(vehicle_counts, "pathogen_keyword", foods)
        .withColumn("menu", monotonically_increasing_id())
        .withColumn("food", explode_outer("foods"))
        .filter("food IS NOT NULL")
        .drop("foods")
    )
    entry_counts = entries.groupBy("pathogen_keyword").count()
    large_group_keys = [
        row[0] for row in entry_counts.filter(col("count") > entries_per_task).collect()
    ]
    is_large_group = col("pathogen_keyword").isin(large_group_keys)
    weight_dfs = [_attribute_in_tasks(entries.filter(~is_large_group), iterations)]
    if large_group_keys:
        weight_dfs.append(
            _attribute_with_joins(entries.filter(is_large_group), iterations)
        )
    return union_by_name(*weight_dfs).selectExpr(
        *_FOOD_KEYS, "outbreaks", "if(weight < 1e-6, 0, weight) AS attributed_illnesses"
    )


def _attribute_with_joins(entries: DataFrame, iterations: int) -> DataFrame:
    """Run EM with one distributed pass per iteration.

    Scales to any number of food sets, since each window partition holds only one.
    """
    weights = entries.select(*_FOOD_KEYS).distinct().withColumn("weight", lit(1.0))
    share = (
        col("illnesses")
        * col("weight")
        / F.sum("weight").over(Window.partitionBy("menu"))
    )
    for _ in range(iterations):
        weights = materialize(
            null_safe_join(entries, weights.select(*_FOOD_KEYS, "weight"), _FOOD_KEYS)
            .withColumn("share", share)
            .groupBy(*_FOOD_KEYS)
            .agg(F.sum("outbreaks").alias("outbreaks"), F.sum("share").alias("weight"))
        )
    return weights


def _attribute_in_tasks(entries: DataFrame, iterations: int) -> DataFrame:
    """Run all EM iterations in one pass, for pathogens whose entries fit in a single task."""

    def run_em(group: pa.Table) -> pa.Table:
        encoded_foods = group["food"].combine_chunks().dictionary_encode()
        food_idx = encoded_foods.indices.to_numpy()
        illnesses = group["illnesses"].to_numpy()
        food_set_idx = np.unique(group["menu"].to_numpy(), return_inverse=True)[1]
        weights = np.ones(len(encoded_foods.dictionary))
        for _ in range(iterations):
            shares = (
                illnesses
                * weights[food_idx]
                / np.bincount(food_set_idx, weights[food_idx])[food_set_idx]
            )
            weights = np.bincount(food_idx, shares)
        return pa.table(
            {
                "pathogen_keyword": group["pathogen_keyword"][: len(weights)],
                "food": encoded_foods.dictionary,
                "outbreaks": np.bincount(
                    food_idx, group["outbreaks"].to_numpy()
                ).astype("int64"),
                "weight": weights,
            }
        )

    schema = "pathogen_keyword string, food string, outbreaks bigint, weight double"
    return entries.groupBy("pathogen_keyword").applyInArrow(run_em, schema)


def attribute_illnesses_to_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each pathogen's illnesses to foods, allowing for multiple suspected foods."""
    feeds = Feeds(spark, data_dir)
    return attribute_illnesses(feeds.pathogens.tag_outbreaks(feeds.outbreaks()))
