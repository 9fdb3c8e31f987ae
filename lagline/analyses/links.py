"""Record linkage with connected components: firm entity resolution and recall event clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    count,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    to_json,
    when,
)

from lagline.functions.text import LETTERS_AND_DIGITS, normalize_text, is_non_empty
from lagline.operators.components import ConnectedComponents
from lagline.operators.execution import materialize
from lagline.operators.grouping import null_safe_join, union_by_name
from lagline.sources.tables import read_table

# Legal entity suffixes stripped when normalizing firm names.
LEGAL_FORMS = ("inc", "llc", "co", "ltd", "corp")
LOT_CODE = "LOT-[0-9]+"


def _with_group_totals(
    node_counts: DataFrame, components: ConnectedComponents
) -> DataFrame:
    """Return each `node` with its component's minimum node, node count and sum of `n`."""
    nodes = materialize(
        components.label(node_counts.groupBy("node").agg(F.sum("n").alias("n")))
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("node").alias("least"),
        count("*").alias("nodes"),
        F.sum("n").alias("total"),
    )
    return null_safe_join(nodes, component_stats, ["component"]).select(
        "node", "least", "nodes", "total"
    )


def firm_groups(raw_recalls: DataFrame) -> DataFrame:
    """Assign each firm name variant to a cluster linked by normalized name or plant address."""
    name_tokens = regexp_extract_all("recalling_firm", lit(LETTERS_AND_DIGITS), 0)
    normalized_name = lower(array_join(name_tokens, " "))
    name_key = regexp_replace(normalized_name, f" ({'|'.join(LEGAL_FORMS)})$", "")
    # JSON-encode the address so its key cannot collide with another address or with a name key.
    address_key = when(
        is_non_empty("street") & is_non_empty("code"), to_json(array("street", "code"))
    )
    edges = materialize(
        raw_recalls.groupBy("recalling_firm", "address_1", "postal_code")
        .count()
        .withColumns(
            {
                "street": normalize_text("address_1"),
                "code": normalize_text("postal_code"),
                "name": name_key,
            }
        )
        .withColumn("plant", address_key)
        .selectExpr(
            "recalling_firm AS node",
            "name <> '' AS has_words",
            "stack(2, name, count, plant, 0L) AS (key, n)",
        )
    ).filter("has_words")
    clusters = _with_group_totals(edges, ConnectedComponents(edges))
    return clusters.toDF(
        "recalling_firm", "group_firm", "group_spellings", "group_rows"
    )


def resolve_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recalling firm name variants that are transitively linked by name or address."""
    return firm_groups(read_table(spark, data_dir, "raw_recalls"))


def event_clusters(raw_recalls: DataFrame) -> DataFrame:
    """Assign each recall event to a cluster linked by shared lot codes."""
    events = raw_recalls.filter(is_non_empty("event_id")).selectExpr(
        "event_id AS node", "code_info"
    )
    lot_codes = regexp_extract_all("code_info", lit(LOT_CODE), 0)
    components = ConnectedComponents(
        events.select("node", explode_outer(lot_codes).alias("key"))
    )
    # Each lot code has exactly one hub node, so counting lots at their hubs avoids double counting.
    node_counts = union_by_name(
        events.selectExpr("node", "0 AS n"),
        components.hubs.selectExpr("hub AS node", "1 AS n"),
    )
    clusters = _with_group_totals(node_counts, components)
    return clusters.toDF("event_id", "cluster_id", "cluster_events", "cluster_lots")


def lot_linked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recall events by shared lot codes to trace contamination through the supply chain."""
    return event_clusters(read_table(spark, data_dir, "raw_recalls"))
