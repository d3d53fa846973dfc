"""Job outcome messages, the run log and failure alerts.

A job reports its outcome as JSON text: ``notebook_name``, ``status``,
``start_time``, ``end_time`` and ``error_message``. Messages are parsed with
Spark's variant type, so malformed text, a non-object or a non-text job name is
recognised in the JVM without a Python UDF, and set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.formatting import pct_half_up, seconds_between, ts_lit
from lakewarden.functions.isotime import parse_iso_utc

LOG_COLUMNS = [
    "log_id", "pipeline_run_id", "notebook_name", "status", "start_time", "end_time", "duration_sec",
    "error_message", "logged_at",
]
OUTCOME_COLUMNS = [
    "pipeline_run_id", "notebook_name", "status", "start_time", "end_time", "error_message", "delivered_at",
]


def _member_text(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "string")


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload row with its parsed fields and whether it counts.

    A payload counts when it is a JSON object whose ``notebook_name`` is
    non-empty text. Columns: pipeline_run_id, delivered_at, payload, valid,
    notebook_name, status, start_time, end_time, error_message.
    """
    v = F.try_parse_json(F.col("payload"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    name_is_text = F.coalesce(F.schema_of_variant(F.variant_get(v, "$.notebook_name", "variant")) == "STRING", F.lit(False))
    name = _member_text(v, "notebook_name")
    status = F.upper(F.trim(_member_text(v, "status")))
    err = F.nullif(_member_text(v, "error_message"), F.lit(""))
    return payloads.select(
        "pipeline_run_id",
        "delivered_at",
        "payload",
        (is_object & name_is_text & (F.length(name) > 0)).alias("valid"),
        name.alias("notebook_name"),
        status.alias("status"),
        parse_iso_utc(_member_text(v, "start_time")).alias("start_time"),
        parse_iso_utc(_member_text(v, "end_time")).alias("end_time"),
        F.when(F.coalesce(status, F.lit("")) != "SUCCESS", err).alias("error_message"),
    )


def quarantine(payloads: DataFrame) -> DataFrame:
    """Payload rows that do not parse into an outcome."""
    return parsed_payloads(payloads).where(~F.col("valid")).select("pipeline_run_id", "delivered_at", "payload")


def earliest_delivery() -> Column:
    """Aggregate of parsed payloads: the outcome delivered first, ties going to the
    smallest payload text."""
    return F.min(F.struct("delivered_at", "payload", "status", "start_time", "end_time", "error_message"))


def run_outcomes(payloads: DataFrame) -> DataFrame:
    """One typed outcome per (pipeline_run_id, notebook_name): the earliest
    delivery. Map-side partial aggregation keeps redeliveries of a hot run cheap."""
    p = parsed_payloads(payloads).where(F.col("valid"))
    first = p.groupBy("pipeline_run_id", "notebook_name").agg(earliest_delivery().alias("first"))
    return first.select("pipeline_run_id", "notebook_name", *[f"first.{name}" for name in OUTCOME_COLUMNS[2:]])


def run_overview(log: DataFrame) -> DataFrame:
    """One row per pipeline run: its jobs and failures, the first failure, and
    the time from the earliest start to the latest end.

    The first failure is the failed row with the earliest start; unknown starts
    come last and ties go to the smallest log_id.
    """
    failed = F.when(
        F.col("status") == "FAILED",
        F.struct(F.col("start_time").isNull().alias("unknown"), "start_time", "log_id", "notebook_name", "error_message"),
    )
    runs = log.groupBy("pipeline_run_id").agg(
        F.count("*").alias("jobs"), F.count(failed).alias("failures"), F.min(failed).alias("first"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
    )
    return runs.select(
        "pipeline_run_id", "jobs", "failures", F.col("first.notebook_name").alias("failed_job"), "first.error_message",
        "start_time", "end_time", seconds_between("start_time", "end_time").cast("long").alias("elapsed_sec"),
    )


def run_duration(outcomes: DataFrame) -> DataFrame:
    """Whole seconds each job ran, truncated toward zero; negatives kept."""
    return outcomes.select(
        "pipeline_run_id", "notebook_name", seconds_between("start_time", "end_time").cast("int").alias("duration_sec")
    )


def without_jobs(outcomes: DataFrame, known: DataFrame) -> DataFrame:
    """``outcomes`` less those whose run and job are in ``known``; null equals null."""
    jobs = known.select(F.col("pipeline_run_id").alias("_run"), F.col("notebook_name").alias("_job"))
    same = F.col("pipeline_run_id").eqNullSafe(F.col("_run")) & F.col("notebook_name").eqNullSafe(F.col("_job"))
    return outcomes.join(jobs, same, "left_anti")


def log_rows(outcomes: DataFrame, last_id: int, as_of: str | Column) -> DataFrame:
    """Log rows for outcomes with a status, numbered after ``last_id`` in order of
    delivery, run and job."""
    from lakewarden.operators.keys import dense_ids

    numbered = dense_ids(
        outcomes.where(F.col("status").isNotNull()),
        [F.col("delivered_at").asc(), F.col("pipeline_run_id").asc(), F.col("notebook_name").asc()],
        start=last_id, id_col="log_id",
    )
    logged_at = ts_lit(as_of) if isinstance(as_of, str) else as_of
    return numbered.select(
        "log_id",
        "pipeline_run_id",
        "notebook_name",
        "status",
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").cast("int").alias("duration_sec"),
        "error_message",
        logged_at.alias("logged_at"),
    )


def largest_id(log: DataFrame) -> int:
    """The largest ``log_id`` of a log, 0 if it has none."""
    return log.agg(F.max("log_id")).first()[0] or 0


def new_log_rows(log: DataFrame, outcomes: DataFrame, as_of: str | Column) -> DataFrame:
    """Log rows for outcomes not yet logged, numbered after the largest stored ``log_id``."""
    return log_rows(without_jobs(outcomes, log), largest_id(log), as_of)


def append_run_log(log: DataFrame, outcomes: DataFrame, as_of: str | Column) -> DataFrame:
    """The whole log after appending the new outcomes; stored rows unchanged."""
    return log.select(*LOG_COLUMNS).unionByName(new_log_rows(log, outcomes, as_of))


def alert_json(run_id: Column, notebook: Column, error: Column, time_text: Column) -> Column:
    """The chat alert message for one failed job, as JSON text. Built with
    ``to_json`` so quotes, newlines and non-ASCII text stay valid JSON."""

    def fact(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))

    msg = F.struct(
        F.lit("Notebook Failure Alert").alias("summary"),
        F.lit("Notebook failed").alias("title"),
        F.array(
            fact("Pipeline Run ID", run_id),
            fact("Notebook", notebook),
            fact("Error", error),
            fact("Time (UTC)", time_text),
        ).alias("facts"),
    )
    return F.to_json(msg, {"ignoreNullFields": "false"})


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` for a zoneless UTC timestamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def failure_alerts(outcomes: DataFrame, as_of: str | Column) -> DataFrame:
    """One alert per outcome with status ``FAILED``."""
    t = ts_lit(as_of) if isinstance(as_of, str) else as_of
    return outcomes.where(F.col("status") == "FAILED").select(
        "pipeline_run_id",
        "notebook_name",
        alert_json(F.col("pipeline_run_id"), F.col("notebook_name"), F.col("error_message"), utc_text(t)).alias("alert_json"),
    )


def late_payloads(payloads: DataFrame, max_delay_sec: int = 3600) -> DataFrame:
    """Outcome messages delivered more than ``max_delay_sec`` after the job ended."""
    p = parsed_payloads(payloads).where(F.col("valid") & F.col("end_time").isNotNull())
    delay = seconds_between("end_time", "delivered_at")
    return (
        p.select("pipeline_run_id", "notebook_name", "end_time", "delivered_at", delay.alias("delay_sec"))
        .where(F.timestamp_diff("MICROSECOND", F.col("end_time"), F.col("delivered_at")) > max_delay_sec * 1_000_000)
        .groupBy("pipeline_run_id", "notebook_name", "delivered_at")
        .agg(F.min(F.struct("end_time", "delay_sec")).alias("_m"))
        .select("pipeline_run_id", "notebook_name", "_m.end_time", "delivered_at", F.col("_m.delay_sec").cast("long").alias("delay_sec"))
    )


def failure_streaks(log: DataFrame) -> DataFrame:
    """Runs of two or more consecutive failures of one job, ordered by start
    time then log id.

    Gaps and islands without a per-job window (one job may own a large share
    of the log): every row gets its global position in (job, start, id) order
    and every failed row its position among failed rows, both from
    range-partitioned dense numbering. Consecutive failures of one job keep
    the difference of the two constant, so each streak is one group of a
    plain aggregate.
    """
    from lakewarden.operators.keys import dense_ids

    order = [F.col("notebook_name").asc(), F.col("start_time").asc(), F.col("log_id").asc()]
    rows = log.where(F.col("start_time").isNotNull()).select("notebook_name", "log_id", "start_time", "status")
    placed = dense_ids(rows, order, id_col="_pos")
    failed = dense_ids(placed.where(F.col("status") == "FAILED"), order, id_col="_fno")
    return (
        failed.groupBy("notebook_name", (F.col("_pos") - F.col("_fno")).alias("_island"))
        .agg(
            F.min(F.struct("start_time", "log_id")).alias("_a"),
            F.max(F.struct("start_time", "log_id")).alias("_b"),
            F.count(F.lit(1)).alias("length"),
        )
        .where(F.col("length") >= 2)
        .select(
            "notebook_name",
            F.col("_a.log_id").alias("first_log_id"),
            F.col("_b.log_id").alias("last_log_id"),
            "length",
            F.col("_a.start_time").alias("first_start"),
            F.col("_b.start_time").alias("last_start"),
        )
    )


def daily_summary(log: DataFrame) -> DataFrame:
    """Runs, failures and durations per (day, job), plus a total row per day
    (job NULL), in one grouping-sets aggregate."""
    base = log.select(
        F.to_date("logged_at").alias("day"), "notebook_name", (F.col("status") == "FAILED").cast("int").alias("_f"),
        "duration_sec",
    )
    return (
        base.groupingSets([["day", "notebook_name"], ["day"]], "day", "notebook_name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("_f").cast("long").alias("failures"),
            F.sum("duration_sec").cast("long").alias("total_duration_sec"),
            F.avg("duration_sec").alias("avg_duration_sec"),
        )
    )


def failure_rate(log: DataFrame) -> DataFrame:
    """Failure rate per job and month of ``logged_at``."""
    return (
        log.groupBy("notebook_name", F.date_format("logged_at", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("status") == "FAILED", 1)).alias("failures"))
        .withColumn("failure_pct", pct_half_up("failures", "runs"))
    )


def duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per job
    (Greenwald-Khanna sketch, merged across tasks; no sort of the log)."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        log.where(F.col("duration_sec").isNotNull())
        .groupBy("notebook_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "notebook_name", "n", F.get("_q", 0).cast("int").alias("p50"), F.get("_q", 1).cast("int").alias("p90"),
            F.get("_q", 2).cast("int").alias("p99"),
        )
    )


def slowest_runs(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest runs per job (duration descending, then log id). The
    rank filter runs in each task before the shuffle."""
    w = Window.partitionBy("notebook_name").orderBy(F.col("duration_sec").desc(), F.col("log_id").asc())
    return (
        log.where(F.col("duration_sec").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("notebook_name", F.col("rank").cast("int"), "log_id", "pipeline_run_id", "duration_sec", "start_time")
    )
