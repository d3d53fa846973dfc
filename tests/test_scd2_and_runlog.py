"""SCD2 laws and run-log edge cases on small rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from lakewarden.operators import runlog, scd2

SNAP = "sku string, ean string, asin string, ean_qty_per_sku int, snapshot_at timestamp_ntz"
JAN = dt.datetime(2024, 1, 1)
FEB = dt.datetime(2024, 2, 1)


def snapshots(spark):
    rows = [
        ("A", "e", "a", 1, JAN), ("B", "e", "a", 2, JAN), ("C", "e", "a", 3, JAN), ("E", "e", "a", 5, JAN),
        ("F", "e", "a", None, JAN),
        ("A", "e", "a", 1, FEB), ("B", "e", "a", 4, FEB), ("D", "e", "a", 6, FEB), ("E", "e", "a", None, FEB),
        ("F", "e", "a", None, FEB), ("F", "e", "a", None, FEB),
        # a key with two different values in one snapshot is set aside
        ("G", "e", "a", 1, FEB), ("G", "e", "a", 2, FEB),
        ("a ", "e", None, 7, FEB),
    ]
    return spark.createDataFrame(rows, SNAP)


def empty_history(spark):
    return spark.createDataFrame([], scd2.HISTORY_SCHEMA)


def test_two_loads(spark):
    snaps = snapshots(spark)
    h1, _ = scd2.apply_snapshot(empty_history(spark), snaps, "2024-01-01 00:00:00")
    h1 = spark.createDataFrame(h1.collect(), scd2.HISTORY_SCHEMA)
    assert sorted(r["surrogate_key"] for r in h1.collect()) == [1, 2, 3, 4, 5]
    h2, aside = scd2.apply_snapshot(h1, snaps, "2024-02-01 00:00:00")
    h2 = spark.createDataFrame(h2.collect(), scd2.HISTORY_SCHEMA)
    rows = {(r["sku"], r["surrogate_key"]): r for r in h2.collect()}
    current = {r["sku"]: r["ean_qty_per_sku"] for r in h2.collect() if r["is_current"]}
    assert current == {"A": 1, "B": 4, "C": 3, "D": 6, "E": None, "F": None, "a ": 7}
    assert [r["sku"] for r in aside.collect()] == ["G"]
    assert not rows[("B", 2)]["is_current"] and rows[("B", 2)]["valid_to"] == FEB
    assert len({r["surrogate_key"] for r in h2.collect()}) == h2.count() == 9
    # the same snapshot again changes nothing
    h3, _ = scd2.apply_snapshot(h2, snaps, "2024-02-01 00:00:00")
    assert sorted(map(tuple, h3.collect())) == sorted(map(tuple, h2.collect()))


def test_value_changing_back_gets_a_new_version(spark):
    rows = [("A", "e", "a", 1, JAN), ("A", "e", "a", 2, FEB), ("A", "e", "a", 1, dt.datetime(2024, 3, 1))]
    snaps = spark.createDataFrame(rows, SNAP)
    h = empty_history(spark)
    for t in ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"]:
        h, _ = scd2.apply_snapshot(h, snaps, t)
        h = spark.createDataFrame(h.collect(), scd2.HISTORY_SCHEMA)
    assert h.count() == 3
    assert h.where("is_current").count() == 1
    assert scd2.history_check(h).count() == 0


def test_load_older_than_history_is_refused(spark):
    snaps = snapshots(spark)
    h, _ = scd2.apply_snapshot(empty_history(spark), snaps, "2024-02-01 00:00:00")
    h = spark.createDataFrame(h.collect(), scd2.HISTORY_SCHEMA)
    try:
        scd2.apply_snapshot(h, snaps, "2024-01-01 00:00:00")
    except ValueError:
        return
    raise AssertionError("an older load must fail")


def test_outcome_parsing_and_alerts(spark):
    # made-up payloads for the test, including broken ones
    rows = [
        ("r1", '{"notebook_name": "n", "status": "success", "start_time": "2024-01-01T00:00:00.900000", '
               '"end_time": "2024-01-01T00:00:02.100000", "error_message": ""}', JAN),
        ("r2", '{"notebook_name": "n", "status": " FAILED ", "start_time": "2024-01-01T00:00:00Z", '
               '"end_time": "2024-01-01T01:31:30+01:00", "error_message": "bad \\"x\\"\\nline 2 \\u00e9"}', JAN),
        ("r2", '{"notebook_name": "n", "status": "SUCCESS"}', FEB),
        ("r3", '{"notebook_name": "n", "status": "FAILED", "start_time": "", "end_time": "2024"}', JAN),
        ("r4", '{"notebook_name": "n", "sta', JAN),
        ("r5", None, JAN),
        ("r6", '{"notebook_name": 5}', JAN),
    ]
    p = spark.createDataFrame(rows, "pipeline_run_id string, payload string, delivered_at timestamp_ntz")
    out = {r["pipeline_run_id"]: r for r in runlog.run_outcomes(p).collect()}
    assert set(out) == {"r1", "r2", "r3"}
    assert out["r1"]["status"] == "SUCCESS" and out["r1"]["error_message"] is None
    assert out["r2"]["status"] == "FAILED" and out["r2"]["end_time"] == dt.datetime(2024, 1, 1, 0, 31, 30)
    assert out["r3"]["start_time"] is None and out["r3"]["end_time"] is None
    d = {r["pipeline_run_id"]: r["duration_sec"] for r in runlog.run_duration(runlog.run_outcomes(p)).collect()}
    assert d == {"r1": 1, "r2": 1890, "r3": None}
    assert runlog.quarantine(p).count() == 3
    alerts = runlog.failure_alerts(runlog.run_outcomes(p), "2025-01-01 00:00:00").collect()
    msgs = {a["pipeline_run_id"]: json.loads(a["alert_json"]) for a in alerts}
    assert msgs["r2"]["facts"][2] == {"name": "Error", "value": 'bad "x"\nline 2 é'}
    assert msgs["r3"]["facts"][2] == {"name": "Error", "value": None}
    assert msgs["r2"]["facts"][3]["value"] == "2025-01-01T00:00:00Z"


def test_dense_ids_are_dense_and_ordered(spark):
    from lakewarden.operators.keys import dense_ids

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ids = dense_ids(df, [F.col("k")], start=10, id_col="i", partitions=7).collect()
    assert sorted((r["k"], r["i"]) for r in ids) == [(k, k + 11) for k in range(5000)]


def test_failure_streaks_boundaries(spark):
    def t(m):
        return dt.datetime(2024, 1, 1, 0, m)

    rows = [
        (1, "a", "FAILED", t(1)), (2, "a", "FAILED", t(2)), (3, "a", "SUCCESS", t(3)), (4, "a", "FAILED", t(4)),
        (5, "a", "FAILED", t(5)), (6, "a", "FAILED", t(5)),
        (7, "b", "FAILED", t(0)), (8, "b", "FAILED", t(9)), (9, "b", "FAILED", None), (10, "c", "FAILED", t(1)),
    ]
    log = spark.createDataFrame(
        [(i, "r", n, s, ts) for i, n, s, ts in rows],
        "log_id bigint, pipeline_run_id string, notebook_name string, status string, start_time timestamp_ntz",
    )
    got = sorted((r["notebook_name"], r["first_log_id"], r["last_log_id"], r["length"]) for r in runlog.failure_streaks(log).collect())
    assert got == [("a", 1, 2, 2), ("a", 4, 6, 3), ("b", 7, 8, 2)]


def test_dense_ids_with_ties_stay_unique_and_dense(spark):
    from lakewarden.operators.keys import dense_ids

    df = spark.range(0, 3000).select((F.col("id") % 7).alias("k"), F.col("id"))
    ids = sorted(r["i"] for r in dense_ids(df, [F.col("k")], start=100, id_col="i", partitions=5).collect())
    assert ids == list(range(101, 3101))
    by_key = {}
    for r in dense_ids(df, [F.col("k")], start=0, id_col="i", partitions=5).collect():
        by_key.setdefault(r["k"], []).append(r["i"])
    lows = sorted((min(v), max(v), k) for k, v in by_key.items())
    assert all(a[1] < b[0] for a, b in zip(lows, lows[1:]))
