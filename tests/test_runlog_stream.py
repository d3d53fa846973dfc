"""The streaming run log: its keyed state over several micro-batches and a restart."""

import datetime as dt
import json

from lakewarden.streaming.runlog_stream import RunLogStream

PAYLOADS = "pipeline_run_id string, delivered_at timestamp_ntz, payload string"


def _message(run, job, day, status="SUCCESS", error=None):
    # Made-up outcome messages.
    text = json.dumps({"notebook_name": job, "status": status, "start_time": "2024-03-01T01:00:00Z", "end_time": "2024-03-01T01:00:09Z", "error_message": error})
    return run, dt.datetime(2024, 3, day), text


def _logger(spark, folder, seed=None):
    job = RunLogStream(spark, f"{folder}/log", seed)

    def deliver(*messages):
        spark.createDataFrame(list(messages), PAYLOADS).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        job.run(spark.readStream.schema(PAYLOADS).parquet(f"{folder}/in"), f"{folder}/checkpoint")
        return sorted((r.log_id, r.pipeline_run_id, r.notebook_name, r.status, r.duration_sec) for r in job.added_rows().collect())

    return job, deliver


def test_outcomes_are_logged_once_over_batches_and_restarts(spark, tmp_path):
    seed = spark.sql(
        "select 7L log_id, 'r0' pipeline_run_id, 'load' notebook_name, 'SUCCESS' status, timestamp_ntz'2024-01-01' start_time, "
        "timestamp_ntz'2024-01-01' end_time, 0 duration_sec, '' error_message, timestamp_ntz'2024-01-01' logged_at"
    )
    job, deliver = _logger(spark, tmp_path, seed)
    # The stored log knows r0; of two deliveries in one batch the earlier one counts.
    first = deliver(
        _message("r0", "load", 1, "FAILED", "known"), _message("r1", "load", 3), _message("r1", "load", 2, "FAILED", "disk"),
        ("r1", dt.datetime(2024, 3, 2), "no json"), ("r1", dt.datetime(2024, 3, 2), "no json"),
    )
    assert first == [(8, "r1", "load", "FAILED", 9)]
    # Redeliveries, also of an outcome that the stored log held, add nothing; a late message is logged.
    second = deliver(_message("r0", "load", 4), _message("r1", "load", 1), _message("r2", "load", 1, "FAILED", "late"))
    assert second == [*first, (9, "r2", "load", "FAILED", 9)]
    # A batch without news keeps the numbering.
    assert deliver(_message("r2", "load", 5)) == second
    assert deliver(_message("r3", "load", 6))[-1][0] == 10
    assert [(r.pipeline_run_id, r.error_message) for r in job.alerts().orderBy("pipeline_run_id").collect()] == [("r1", "disk"), ("r2", "late")]
    assert [r.payload for r in job.quarantined().collect()] == ["no json"] * 2
    assert job.log().count() == 4


def test_unknown_runs_and_missing_statuses(spark, tmp_path):
    """A null run id is a run like any other; an outcome without a status is
    settled when it first arrives, and never logged."""
    job, deliver = _logger(spark, tmp_path)
    assert deliver(_message(None, "load", 1), _message("r1", "load", 1, None)) == [(1, None, "load", "SUCCESS", 9)]
    assert len(deliver(_message(None, "load", 2), _message("r1", "load", 2))) == 1
    assert job.alerts().count() == 0
