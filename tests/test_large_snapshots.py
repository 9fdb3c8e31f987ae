"""Tests for recall snapshots too large for a single task, using synthetic files."""

import json

from pyspark.sql.functions import input_file_name

from lagline import queries
from lagline.operators import execution
from lagline.sinks.landing import LandingZone
from tests.awkward import RUN_DATES
from tests.support import override_spark_conf, write_tables

DAY = RUN_DATES[0]
RECALL_NUMBERS = [f"F-{number:04}" for number in range(1000)]
TRUNCATED_JSON = '[{"recall_number": "F-'


def test_snapshot_in_skewed_split_is_loaded_in_chunks(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(execution, "PORTION_BYTES", 2_000)
    records = [{"recall_number": number} for number in RECALL_NUMBERS]
    contents = [TRUNCATED_JSON, *(json.dumps(records[n::200]) for n in range(200))]
    files = [
        {"file_id": n, "run_date": DAY, "content": text}
        for n, text in enumerate(contents)
    ]
    exports = [{"file_id": 0, "run_date": DAY, "content": "Primary Mode\nFood\n"}]
    data_dir = write_tables(
        tmp_path / "data", recall_files=files, outbreak_files=exports
    )

    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        report = queries.load_raw_tables(spark, data_dir, warehouse.root).collect()

    assert report[0] == ("recalls", DAY, len(files), 0, len(RECALL_NUMBERS))
    loaded_df = spark.table("raw.recalls").withColumn("file", input_file_name())
    assert sorted(row.recall_number for row in loaded_df.collect()) == RECALL_NUMBERS
    rejected_df = LandingZone(warehouse).rejected_recall_files.read(
        "content string", [DAY]
    )
    assert rejected_df.collect() == [(DAY, TRUNCATED_JSON)]
    rows_per_file = dict(loaded_df.groupBy("file").count().collect())
    assert max(rows_per_file.values()) < len(RECALL_NUMBERS) / 4
