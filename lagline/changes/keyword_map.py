"""Update the keyword map of an existing warehouse without restaging the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from lagline.jobs.build import LAYERS, build_models, open_models, open_sources
from lagline.operators.execution import materialize
from lagline.operators.grouping import count_changes, union_by_name
from lagline.quality.keyword_gaps import find_misspelled_keywords
from lagline.schemas import MAPPING_COLUMNS
from lagline.sinks.warehouse import BRONZE, Warehouse
from lagline.sources.keyword_map import read_keyword_map


def with_misspellings(keyword_map: DataFrame, recalls: DataFrame) -> DataFrame:
    """Add a copy of each map row for every misspelling of its keyword found in recall reasons."""
    misspellings = find_misspelled_keywords(recalls, keyword_map).select(
        "word", "keyword"
    )
    joined = keyword_map.join(misspellings, lower("fda_keyword") == col("keyword"))
    variants = joined.withColumn("fda_keyword", col("word")).select(*MAPPING_COLUMNS)
    return union_by_name(keyword_map, variants).distinct()


def replace_keyword_map(warehouse: Warehouse, new_map: DataFrame) -> DataFrame:
    """Store a new map, rebuild matches and marts from the staged tables, and count the changes.

    Only the staged tables have to be up to date, so an interrupted run can be retried.
    """
    models = open_models(warehouse, [BRONZE])
    staged = {name: df for name, df in models.items() if LAYERS[name] == BRONZE}
    tables = {
        name: warehouse.table(LAYERS[name], name)
        for name in LAYERS.keys() - staged.keys()
    }
    before = {name: table.read() for name, table in tables.items() if table.exists}
    sources = open_sources(
        warehouse, warehouse.root, materialize(new_map), is_new_map=True
    )

    def summarize_changes(name: str, df: DataFrame) -> DataFrame:
        after = df.selectExpr("1 AS row") if name in staged else df
        changes = count_changes(
            after if name in staged else before.get(name, df.limit(0)), after
        )
        labels = f"'{LAYERS[name]}' AS layer", f"'{name}' AS model"
        return changes.selectExpr(*labels, f"{name not in staged} AS was_rebuilt", "*")

    built = build_models(warehouse, sources, **staged)
    # Materialize the comparison now: the old rows are retained only until the next write.
    return materialize(
        union_by_name(*(summarize_changes(name, df) for name, df in built.items()))
    )


def apply_keyword_map_change(
    spark: SparkSession, data_dir: str, keyword_map: str | None = None
) -> DataFrame:
    """Apply a new keyword map to a warehouse, rebuild downstream models and report the changes.

    `keyword_map` is the path to a CSV file. If omitted, the stored map is extended with the
    misspellings of its keywords found in recall reasons.
    """
    warehouse = Warehouse(spark, data_dir)
    if keyword_map:
        return replace_keyword_map(
            warehouse, read_keyword_map(spark, keyword_map).distinct()
        )
    models = open_models(warehouse, [])
    extended_map = with_misspellings(
        models["pathogen_mapping"], models["stage_recalls"]
    )
    return replace_keyword_map(warehouse, extended_map)
