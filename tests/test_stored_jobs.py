"""Stored results: the run log, the SKU history and the table registry, on made-up rows."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakewarden.functions.isotime import parse_iso_utc
from lakewarden.operators import scd2
from lakewarden.plans.history import apply_load, read_history, replay
from lakewarden.plans.runlog_job import log_outcomes, open_log
from lakewarden.plans.scan import save_catalog
from lakewarden.sources import store


def payloads(spark, jobs):
    rows = [
        (run, datetime(2024, 6, day), json.dumps({"notebook_name": "load", "status": status, "start_time": None, "end_time": None, "error_message": "made up"}))
        for run, day, status in jobs
    ]
    return spark.createDataFrame(rows, "pipeline_run_id string, delivered_at timestamp_ntz, payload string")


def test_runs_repeated_in_any_order_add_nothing(spark, tmp_path):
    log, work = str(tmp_path / "log"), str(tmp_path / "work")
    first = payloads(spark, [("a", 1, "SUCCESS"), ("b", 2, "FAILED")])
    second = payloads(spark, [("c", 3, "FAILED")])
    alerts = lambda: spark.read.parquet(*[store.version_path(f"{log}/alerts", v) for v in store.committed_versions(spark, f"{log}/alerts")]).count()
    assert log_outcomes(first, log, work, "2024-06-10 00:00:00").count() == 2
    assert log_outcomes(second, log, work, "2024-06-11 00:00:00").count() == 1
    stored = sorted(map(tuple, open_log(spark, log).collect()))
    assert [row[:2] for row in stored] == [(1, "a"), (2, "b"), (3, "c")] and alerts() == 2
    for again in (second, first):
        assert log_outcomes(again, log, work, "2024-06-10 00:00:00").count() == 0
    assert sorted(map(tuple, open_log(spark, log).collect())) == stored and alerts() == 2


def test_outcomes_without_a_run_are_logged_once(spark, tmp_path):
    log, work = str(tmp_path / "log"), str(tmp_path / "work")
    messages = payloads(spark, [(None, 1, "FAILED"), ("a", 2, "FAILED")])
    assert [log_outcomes(messages, log, work, "2024-06-10 00:00:00").count() for _ in range(3)] == [2, 0, 0]
    assert sum(spark.read.parquet(store.version_path(f"{log}/alerts", v)).count() for v in store.committed_versions(spark, f"{log}/alerts")) == 2


def test_a_half_written_first_log_is_written_again(spark, tmp_path):
    log, work = tmp_path / "log", str(tmp_path / "work")
    (log / "seed/_temporary/0").mkdir(parents=True)
    seed = open_log(spark, str(tmp_path / "other")).limit(0).unionByName(
        spark.createDataFrame([(7, "a", "load", "SUCCESS")], "log_id long, pipeline_run_id string, notebook_name string, status string"), allowMissingColumns=True
    )
    messages = payloads(spark, [("a", 1, "SUCCESS"), ("b", 2, "FAILED")])
    assert [log_outcomes(messages, str(log), work, "2024-06-10 00:00:00", seed=seed).count() for _ in range(3)] == [1, 0, 0]
    assert sorted(r["log_id"] for r in open_log(spark, str(log)).collect()) == [7, 8]


def test_closed_versions_are_written_once(spark, tmp_path):
    time = lambda month: datetime(2024, month, 1)
    rows = [("s", "e", "a", month // 2, time(month)) for month in range(1, 8)] + [("t", None, "a", 1, time(1))]
    snapshots = spark.createDataFrame(rows, "sku string, ean string, asin string, ean_qty_per_sku int, snapshot_at timestamp_ntz")
    target = str(tmp_path / "history")
    stored, loads = replay(target, spark.createDataFrame([], scd2.HISTORY_SCHEMA), snapshots)
    kept = sorted(map(tuple, stored.collect()))
    assert [row[4] for row in kept if row[1] == "s"] == [0, 1, 2, 3] and len(kept) == 5 and len(loads) == 7
    closed = spark.read.parquet(target).where("not is_current")
    assert closed.count() == 3  # not once per load
    assert sorted(map(tuple, read_history(spark, target, loads[0].after).collect())) == [(1, "s", "e", "a", 0, time(1), datetime(9999, 12, 31), True), (2, "t", None, "a", 1, time(1), datetime(9999, 12, 31), True)]

    # A load that stopped before its folder was complete does not count.
    (tmp_path / "history/v=00000008/is_current=true").mkdir(parents=True)
    assert sorted(map(tuple, read_history(spark, target).collect())) == kept


def test_a_refused_load_writes_nothing(spark, tmp_path):
    row = (1, "s", "e", "a", 1, datetime(2024, 5, 1), datetime(9999, 12, 31), True)
    history = spark.createDataFrame([row], scd2.HISTORY_SCHEMA)
    snapshots = spark.createDataFrame([("s", "e", "a", 2, datetime(2024, 1, 1))], "sku string, ean string, asin string, ean_qty_per_sku int, snapshot_at timestamp_ntz")
    with pytest.raises(ValueError):
        apply_load(str(tmp_path / "history"), history, snapshots, "2024-01-01 00:00:00")
    assert not os.path.exists(tmp_path / "history")


def test_text_files_are_replaced_as_files(spark, tmp_path):
    path = str(tmp_path / "registry" / "table_registry.json")
    for text in ("[1, 2, 3]", "[é]"):
        store.write_text(spark, path, text)
        with open(path, encoding="utf-8") as file:
            assert file.read() == text


def test_a_time_followed_by_a_line_break_is_not_a_time(spark):
    frame = spark.createDataFrame([("2024-01-01T00:00:00\n",), ("2024-01-01T00:00:00Z",)], "text string")
    assert [r[0] for r in frame.select(parse_iso_utc(F.col("text"))).collect()] == [None, datetime(2024, 1, 1)]


def test_a_saved_catalog_is_a_table_with_its_newest_rows(spark):
    for names in (["a", "b"], ["c"]):
        save_catalog(spark.createDataFrame([(name,) for name in names], "file_name string"), "saved_catalog_test")
        assert sorted(r[0] for r in spark.table("saved_catalog_test").collect()) == names
