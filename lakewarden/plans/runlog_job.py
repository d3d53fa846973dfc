"""The run-logging job: parse delivered outcomes, skip those already logged,
append the rest to the stored log, and emit one alert per new failure.

The stored log is a folder holding the log as it was first stored (``seed``)
and one committed version per logging run with the rows that it added
(``runs``). A run skips what any earlier run has logged and never rewrites
stored rows, so running it again adds nothing. Alerts are written after the
rows, for every logged failure that has none yet: a run that stops in between
leaves its alerts to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators import runlog
from lakewarden.sources import store

EMPTY_LOG = (
    "log_id bigint, pipeline_run_id string, notebook_name string, status string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, duration_sec int, error_message string, logged_at timestamp_ntz"
)


def _committed(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of all committed versions under ``folder``."""
    versions = store.committed_versions(spark, folder)
    return spark.read.parquet(*[store.version_path(folder, v) for v in versions]) if versions else None


def open_log(spark: SparkSession, log_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """The stored log (seed plus every run's rows), created from ``seed`` (or
    empty) if missing."""
    seed_dir = f"{log_dir}/seed"
    if not store.exists(spark, f"{seed_dir}/_SUCCESS"):
        first = seed.select(*runlog.LOG_COLUMNS) if seed is not None else spark.createDataFrame([], EMPTY_LOG)
        first.write.mode("overwrite").parquet(seed_dir)  # replaces what a stopped attempt left
    log = spark.read.parquet(seed_dir).select(*runlog.LOG_COLUMNS)
    added = _committed(spark, f"{log_dir}/runs")
    return log if added is None else log.unionByName(added.select(*runlog.LOG_COLUMNS))


def log_outcomes(payloads: DataFrame, log_dir: str, work_dir: str, as_of: str, seed: DataFrame | None = None) -> DataFrame:
    """Run the logging job at ``as_of`` and return the rows it added, none if all
    outcomes were logged before. Side outputs: ``<work_dir>/quarantine`` (payloads
    that do not parse) and ``<log_dir>/alerts`` (one JSON message per added failed row)."""
    spark = payloads.sparkSession
    before = open_log(spark, log_dir, seed)
    runlog.quarantine(payloads).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    _, added = store.write_version(runlog.new_log_rows(before, runlog.run_outcomes(payloads), as_of), f"{log_dir}/runs")
    alerts = _committed(spark, f"{log_dir}/runs").where(F.col("status") == "FAILED").select(
        "pipeline_run_id",
        "notebook_name",
        runlog.alert_json(
            F.col("pipeline_run_id"), F.col("notebook_name"), F.col("error_message"), runlog.utc_text(F.col("logged_at"))
        ).alias("alert_json"),
    )
    sent = _committed(spark, f"{log_dir}/alerts")
    if sent is not None:
        alerts = runlog.without_jobs(alerts, sent)
    store.write_version(alerts, f"{log_dir}/alerts")
    return added
