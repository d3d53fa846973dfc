"""References between tables, run overviews and history repair on rows made up for the tests."""

import datetime as dt

from lakewarden.operators import runlog, scd2
from lakewarden.operators.relationships import relationships


def test_columns_refer_to_keys_that_hold_all_their_values(spark):
    long = "x" * 100
    tables = {
        "a": spark.createDataFrame([(1, "p", long), (2, "q", "z"), (3, "1", " z")], "id int, code string, text string"),
        "b": spark.createDataFrame([(1, "p", long, None), (1, None, long, None), (3, "q", "z", None)], "a_id long, a_code string, t string, none int"),
        "c": spark.createDataFrame([(1, "P"), (4, "q"), (None, "q")], "x long, y string"),
        "d": spark.createDataFrame([(1.5,)], "ratio double"),
        "e": spark.createDataFrame([], "id int"),
    }
    got = {tuple(r) for r in relationships(tables).collect()}
    assert got == {("b", "a_id", "a", "id", 2), ("b", "a_code", "a", "code", 2), ("b", "t", "a", "text", 2)}


def test_run_overview_names_the_first_failure(spark):
    def t(minute):
        return dt.datetime(2024, 1, 1, 0, minute)

    rows = [
        (1, "r", "a", "SUCCESS", t(0), t(1), None), (2, "r", "b", "FAILED", None, t(9), "late"),
        (4, "r", "c", "FAILED", t(2), t(3), "tie"), (3, "r", "d", "FAILED", t(2), None, "first"),
        (5, "s", "a", "SUCCESS", t(5), None, None),
    ]
    log = spark.createDataFrame(
        rows, "log_id long, pipeline_run_id string, notebook_name string, status string, start_time timestamp_ntz, end_time timestamp_ntz, error_message string"
    )
    got = sorted(tuple(r) for r in runlog.run_overview(log).collect())
    assert got == [("r", 4, 3, "d", "first", t(0), t(9), 540), ("s", 1, 0, None, None, t(5), None, None)]


def test_repaired_history_has_one_line_of_versions(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    end = dt.datetime(9999, 12, 31)
    rows = [
        (1, "s", None, "a", None, day(1), end, True), (5, "s", None, "a", 7, day(1), day(9), False),
        (6, "s", None, "a", 8, day(1), day(2), False), (2, "s", None, "a", 7, day(4), day(3), True),
        (3, "S", None, "a", None, day(2), day(3), False),
    ]
    history = spark.createDataFrame(rows, scd2.HISTORY_SCHEMA)
    repaired = scd2.repair(history)
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (2, "s", None, "a", 7, day(4), end, True), (3, "S", None, "a", None, day(2), end, True), (5, "s", None, "a", 7, day(1), day(4), False)
    ]
    assert scd2.history_check(repaired).isEmpty()
    assert sorted(scd2.repair(repaired).collect()) == sorted(repaired.collect())
