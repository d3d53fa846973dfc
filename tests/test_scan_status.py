"""The state of listed files, decided by their attempts."""

from datetime import datetime

from lakewarden.operators.catalog import scan_status


def test_attempts_are_not_broadcast(spark):
    files = spark.createDataFrame([("r/a.csv", "a.csv"), ("r/b.orc", "b.orc"), ("r/c.txt", "c.txt")], "file_path string, file_name string")
    reads = spark.createDataFrame([("r/a.csv", datetime(2024, 1, 1), None)], "file_path string, attempted_at timestamp, error_message string")
    found = scan_status(files, reads)
    assert {(row["file_path"], row["scan_status"]) for row in found.collect()} == {("r/a.csv", "success"), ("r/b.orc", "read_error"), ("r/c.txt", "unsupported_format")}
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
