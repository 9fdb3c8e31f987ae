"""Test that table writes are atomic and the catalog stays in sync."""

import random
from pathlib import Path

import pytest

from lagline.operators.execution import create_local_df
from lagline.sinks.tables import UpsertTable, OverwriteTable
from lagline.sinks.warehouse import Warehouse


def test_overwrite_can_read_from_target_table(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path))
    table.replace(spark.range(1, 3))
    for batch_id in range(3):
        table.replace(table.read().selectExpr("id * 2 AS id"), mark=batch_id)
    reopened = OverwriteTable(spark, str(tmp_path))
    assert sorted(reopened.read().collect()) == [(8,), (16,)]
    assert reopened.has_applied(2) and not reopened.has_applied(3)
    assert len(list(tmp_path.iterdir())) == 2


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.write("gold", "numbers", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.write("gold", "numbers", failing_df)
    assert warehouse.table("gold", "numbers").read().count() == 2
    assert spark.table("gold.numbers").count() == 2
    warehouse.write("gold", "numbers", spark.range(5))
    assert spark.table("gold.numbers").count() == 5


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("gold", "nothing").read()


def test_upserts_and_deletes_persist_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "rewrite_every", 3)
    monkeypatch.setattr(UpsertTable, "folders", 6)
    rng, expected = random.Random(4), {}
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *"abcde"], 3)
        ]
        table = UpsertTable(spark, str(tmp_path), ["key"])
        table.merge(
            create_local_df(spark, changes, "key string, value int, is_deleted boolean")
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        rows = table.read().collect()
        assert len(rows) == len(dict(rows))
        assert dict(rows) == {
            key: value for key, value in expected.items() if value is not None
        }


def test_write_uses_layer_schema_or_falls_back_to_default(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), default_schema="sandbox")
    warehouse.write(None, "loose", spark.range(1))
    warehouse.write(" gold ", "loose", spark.range(2))
    assert [
        spark.table(f"{schema}.loose").count() for schema in ("sandbox", "gold")
    ] == [1, 2]


def test_catalog_reflects_schema_changes(spark, warehouse):
    warehouse.write("gold", "changing", spark.range(1))
    warehouse.write("gold", "changing", spark.range(1).selectExpr("'x' AS text"))
    assert spark.table("gold.changing").first().asDict() == {"text": "x"}


def test_stale_catalog_entries_can_be_replaced(spark, warehouse):
    warehouse.attach("gold", "stale", "id bigint", warehouse.folder("nowhere"))
    warehouse.create_view("gold", "stale_view", "SELECT 1 AS id")
    warehouse.write("gold", "stale", spark.range(4))
    assert (
        warehouse.create_view("gold", "stale_view", "SELECT id FROM gold.stale").count()
        == 4
    )


def test_warehouse_supports_relative_root(spark, tmp_path):
    root = Path(*[".."] * len(Path.cwd().parents), *tmp_path.parts[1:])
    Warehouse(spark, str(root)).write("gold", "nearby", spark.range(3))
    assert spark.table("gold.nearby").count() == 3


def test_existing_managed_table_is_not_overwritten(spark, warehouse):
    spark.range(7).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.write(None, "precious", spark.range(1))
    assert spark.table("default.precious").count() == 7
