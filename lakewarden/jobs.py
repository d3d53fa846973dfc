"""Ready-made jobs: each takes a session and the folder holding the input
tables (``<tables_dir>/<name>.parquet``) and returns its result DataFrame,
with every parameter at its default.

They are thin: load tables, call the operators, select the output columns.
Jobs that store results put them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.formatting import friendly_size
from lakewarden.functions.paths import file_extension, parent_folder
from lakewarden.operators import catalog as cat
from lakewarden.operators import composite
from lakewarden.operators import discovery as disc
from lakewarden.operators import profile as prof
from lakewarden.operators import lake_health as health
from lakewarden.operators import reports
from lakewarden.operators import runlog
from lakewarden.operators import scd2
from lakewarden.operators.relationships import relationships
from lakewarden.sources import listing as lst
from lakewarden.sources.tables import fresh_dir, load_table, materialize


class Lake:
    """The four tables describing a lake scan, loaded once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.listing = load_table(spark, tables_dir, "lake_files")
        self.reads = load_table(spark, tables_dir, "file_reads")
        self.fields = load_table(spark, tables_dir, "file_fields")
        self.cells = load_table(spark, tables_dir, "file_cells")
        self._files = None
        self._status = None

    def files(self) -> DataFrame:
        """The current listing, computed once per job (one row per file)."""
        if self._files is None:
            self._files = materialize(lst.current_listing(self.listing), "files")
        return self._files

    def only(self, files: DataFrame) -> Lake:
        """This lake with no other files than a few of those listed."""
        few = copy.copy(self)
        few._files, few._status = materialize(files, "few-files"), None
        few.reads, few.fields, few.cells = (
            part.join(F.broadcast(few._files.select("file_path")), "file_path", "left_semi") for part in (self.reads, self.fields, self.cells)
        )
        return few

    def status(self) -> DataFrame:
        """Scan status per listed file, computed once per job."""
        if self._status is None:
            self._status = materialize(cat.scan_status(self.files(), self.reads), "status")
        return self._status

    def read_ok(self) -> DataFrame:
        return cat.read_files(self.status())

    def catalog(self, as_of: str = cat.DEFAULT_AS_OF, n: int = 5) -> DataFrame:
        return cat.build_catalog(self.files(), self.reads, self.fields, self.cells, as_of, n, self.status())


# -- listing and scalar columns ------------------------------------------------------


def list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the current listing with its name, path and size."""
    return lst.list_files(load_table(spark, tables_dir, "lake_files"))


def list_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the table folders directly under <root>tables/erp/."""
    return lst.list_tables(load_table(spark, tables_dir, "lake_files"))


def file_extension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased extension of each listed file, which decides its reader."""
    files = lst.current_listing(load_table(spark, tables_dir, "lake_files"))
    return files.select("file_path", "file_name", file_extension(F.col("file_name")).alias("file_extension"))


def parent_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder of each listed file, slashes normalised, for grouping files."""
    files = lst.current_listing(load_table(spark, tables_dir, "lake_files"))
    return files.select("file_path", parent_folder(F.col("file_path")).alias("folder"))


def friendly_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human-readable size of each listed file (two decimals, B to PB)."""
    files = lst.current_listing(load_table(spark, tables_dir, "lake_files"))
    return files.select("file_path", "file_size_bytes", friendly_size("file_size_bytes").alias("file_size_friendly"))


def partition_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition keys implied by key=value folders in each listed file's path."""
    return cat.partition_columns(lst.current_listing(load_table(spark, tables_dir, "lake_files")))


def hidden_and_marker_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files whose names start with '_' (marker) or '.' (hidden)."""
    return reports.hidden_and_marker_files(lst.current_listing(load_table(spark, tables_dir, "lake_files")))


def files_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file ranked from the largest down."""
    return reports.files_by_size(lst.current_listing(load_table(spark, tables_dir, "lake_files")))


# -- per-file scan results -------------------------------------------------------------


def scan_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each listed file is unsupported, unreadable or read, with format and error."""
    return Lake(spark, tables_dir).status()


def describe_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column count, ordered names, name-and-type strings and schema JSON of read files."""
    lake = Lake(spark, tables_dir)
    return cat.describe_schema(lake.read_ok(), lake.fields).drop("schema_fingerprint")


def schema_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-, case- and type-blind fingerprint of each read file's column names."""
    lake = Lake(spark, tables_dir)
    return cat.describe_schema(lake.read_ok(), lake.fields).select("file_path", "schema_fingerprint")


def file_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, null percentage per column and null columns of each read file."""
    lake = Lake(spark, tables_dir)
    return cat.file_profile(lake.read_ok(), lake.fields, cat.cell_counts(lake.cells))


def file_previews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of each read file as JSON objects."""
    lake = Lake(spark, tables_dir)
    return cat.file_previews(lake.read_ok(), lake.fields, lake.cells, 5)


def scan_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog, also written as a stored table and exposed as the view
    ``file_metadata``."""
    from lakewarden.plans.scan import run_scan

    return run_scan(Lake(spark, tables_dir))


# -- catalog reports --------------------------------------------------------------------


def files_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read files holding at least one null cell."""
    return reports.files_with_nulls(Lake(spark, tables_dir).catalog())


def schema_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read files grouped by schema fingerprint."""
    return reports.schema_groups(Lake(spark, tables_dir).catalog())


def scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, rows and schemas overall, by extension and by status."""
    return reports.scan_summary(Lake(spark, tables_dir).catalog())


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders whose read files carry more than one schema fingerprint."""
    return reports.schema_drift(Lake(spark, tables_dir).catalog())


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest files with friendly size and row count."""
    lake = Lake(spark, tables_dir)
    return reports.largest_files(lake.only(reports.largest(lake.files(), 10)).catalog(), 10)


def catalog_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-column catalog summary, registered as the view file_metadata."""
    view = cat.catalog_view(Lake(spark, tables_dir).catalog())
    view.createOrReplaceTempView("file_metadata")
    return view


def save_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog summary as the table lake_file_metadata, replacing it."""
    from lakewarden.plans.scan import save_catalog as save

    view = cat.catalog_view(Lake(spark, tables_dir).catalog())
    return save(view, "lake_file_metadata")


def empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read files with no rows: no columns at all, or a header only."""
    return reports.empty_files(Lake(spark, tables_dir).catalog())


def read_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable files grouped by extension and first error line."""
    lake = Lake(spark, tables_dir)
    return reports.read_error_report(lake.files(), lake.status())


def column_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of one file whose names differ only in case."""
    lake = Lake(spark, tables_dir)
    return reports.column_name_collisions(lake.read_ok(), lake.fields)


def fingerprint_type_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint groups whose files differ in column order, case or types."""
    lake = Lake(spark, tables_dir)
    ok = lake.read_ok()
    fps = cat.describe_schema(ok, lake.fields).select("file_path", "schema_fingerprint")
    return reports.fingerprint_type_mismatch(ok, lake.fields, fps)


def null_rate_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rate of each column name across the read files of each folder."""
    lake = Lake(spark, tables_dir)
    return reports.null_rate_by_folder(lake.read_ok(), lake.files(), lake.fields, lake.cells)


# -- listing health -----------------------------------------------------------------------


def listing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between a file's modification and its listing, per lake area and source."""
    return health.listing_lag(load_table(spark, tables_dir, "lake_files"))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed more than once, and whether they changed in between."""
    return health.duplicate_listings(load_table(spark, tables_dir, "lake_files"))


def catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files added or rewritten between the listings of 2024-07-01 and 2025-01-01."""
    return health.catalog_diff(load_table(spark, tables_dir, "lake_files"))


def folder_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count and bytes of every folder, including everything beneath it."""
    return health.folder_size_rollup(lst.current_listing(load_table(spark, tables_dir, "lake_files")))


def table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last change of each table folder and whether it is older than 30 days."""
    return health.table_freshness(lst.current_listing(load_table(spark, tables_dir, "lake_files")))


def small_file_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table folders made of many small Parquet files."""
    return health.small_file_tables(lst.current_listing(load_table(spark, tables_dir, "lake_files")))


def read_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that needed more than one open attempt, with the final outcome."""
    return health.read_retries(load_table(spark, tables_dir, "file_reads"))


# -- table discovery -----------------------------------------------------------------------


class Tables(Lake):
    """The lake's Parquet table folders under one base (default
    ``<root>tables/erp/``) and their merged schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str, base: str | None = None):
        super().__init__(spark, tables_dir)
        self.base = base
        self.tfiles = materialize(disc.table_files(self.files(), self.read_ok(), base), "table_files")
        self.merged = materialize(disc.merged_schema(self.tfiles, self.fields), "merged_schema")

    def profile(self) -> DataFrame:
        return disc.table_column_profile(self.tfiles, self.fields, self.cells, self.merged)


def read_table_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged schema of the order_lines table folder, flagging type conflicts."""
    t = Tables(spark, tables_dir)
    return disc.read_table_merged(t.tfiles, t.fields, "order_lines")


def table_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet file count and size per table folder."""
    listing = load_table(spark, tables_dir, "lake_files")
    return disc.table_storage(lst.current_listing(listing), listing=listing)


def table_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of each conflict-free table over all its files' rows."""
    return Tables(spark, tables_dir).profile()


def table_profile_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of each table over its first 1,000,000 rows."""
    t = Tables(spark, tables_dir)
    first = disc.first_rows(t.tfiles, t.cells, 1_000_000)
    sample_cells = t.cells.join(first.select("file_path", "row_no"), ["file_path", "row_no"], "left_semi")
    return disc.table_column_profile(t.tfiles, t.fields, sample_cells, t.merged)


def registry_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One draft registry entry per readable table."""
    t = Tables(spark, tables_dir)
    return disc.registry_entries(t.tfiles, t.merged, "erp")


def registry_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry primary keys filled from the tables' key candidates."""
    t = Tables(spark, tables_dir)
    keys = disc.primary_keys_from_profile(t.profile(), t.merged)
    return disc.registry_entries(t.tfiles, t.merged, "erp", primary_keys=keys).select("table_name", "primary_keys")


def export_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All registry entries as one JSON document, also written as table_registry.json."""
    from lakewarden.plans.discover import write_registry

    t = Tables(spark, tables_dir)
    return write_registry(disc.registry_entries(t.tfiles, t.merged, "erp"))


def discover_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, storage, column count and row count of every table; stores profile and registry."""
    from lakewarden.plans.discover import run_discovery

    return run_discovery(Tables(spark, tables_dir), "erp")


def type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that files of one table folder store with different types."""
    lake = Lake(spark, tables_dir)
    return disc.type_conflicts(disc.lake_table_files(lake.files(), lake.read_ok()), lake.fields)


def schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each column first and last appeared in each table folder."""
    lake = Lake(spark, tables_dir)
    return disc.schema_evolution(disc.lake_table_files(lake.files(), lake.read_ok()), lake.fields)


# -- warehouse column profiles -----------------------------------------------------------

WAREHOUSE_TABLES = [
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
    "embeddings", "pages", "benchmark", "labels", "conversations",
]


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact column profile of the orders table."""
    return prof.column_profile(load_table(spark, tables_dir, "orders"), "orders")


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of lineitem with approximate distinct counts."""
    return prof.column_profile_approx(load_table(spark, tables_dir, "lineitem"), "lineitem")


def key_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-column key candidates of the orders table."""
    return prof.key_candidates(load_table(spark, tables_dir, "orders"), "orders")


def composite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest sets of up to three columns that identify the rows of lineitem."""
    return composite.composite_keys(load_table(spark, tables_dir, "lineitem"), "lineitem")


def profile_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every warehouse table, in one job when all tables profile
    cleanly. If that job fails, each table is profiled in its own job and a
    table that cannot be read or profiled is left out instead of stopping
    the rest."""
    tables = {}
    for name in WAREHOUSE_TABLES:
        try:
            tables[name] = load_table(spark, tables_dir, name)
        except Exception:
            continue
    if not tables:
        return spark.createDataFrame(
            [], "table_name string, column_name string, row_count bigint, null_count bigint, null_pct double, "
            "distinct_count bigint, likely_pk_candidate boolean",
        )
    try:
        return materialize(prof.profile_tables(tables), "profile-all")
    except Exception:
        pass
    done = []
    for name, df in tables.items():
        try:
            done.append(materialize(prof.column_profile(df, name), f"profile-{name}"))
        except Exception:
            continue
    out = done[0] if done else materialize(prof.profile_tables({}), "profile-none")
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def table_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose values all occur in a key of another warehouse table."""
    return relationships({name: load_table(spark, tables_dir, name) for name in WAREHOUSE_TABLES})


# -- SCD2 history --------------------------------------------------------------------------

SCD2_AS_OF = "2024-01-01 06:00:00"


def _sku(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables_dir, "sku_snapshots"), load_table(spark, tables_dir, "sku_history")


def scd2_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SKU history table, created empty only if missing."""
    from lakewarden.plans.history import create_history

    return create_history(spark, f"{tables_dir.rstrip('/')}/sku_history.parquet")


def scd2_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose current history value differs from the 2024-01-01 snapshot."""
    snaps, hist = _sku(spark, tables_dir)
    source, _ = scd2.snapshot_source(snaps, SCD2_AS_OF)
    return scd2.changed_keys(hist, source)


def scd2_expire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with changed keys' current rows closed at the load time."""
    snaps, hist = _sku(spark, tables_dir)
    source, _ = scd2.snapshot_source(snaps, SCD2_AS_OF)
    return scd2.expire(hist, source, SCD2_AS_OF)


def scd2_new_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New current versions for the 2024-01-01 snapshot, with fresh surrogate keys."""
    snaps, hist = _sku(spark, tables_dir)
    source, _ = scd2.snapshot_source(snaps, SCD2_AS_OF)
    return scd2.new_versions(hist, source, SCD2_AS_OF, scd2.max_key(hist))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense surrogate keys for every business key, after the stored maximum."""
    snaps, hist = _sku(spark, tables_dir)
    return scd2.surrogate_keys(snaps, scd2.max_key(hist))


def scd2_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2024-01-01 snapshot applied to the history, stored as a new version."""
    from lakewarden.plans.history import apply_load

    snaps, hist = _sku(spark, tables_dir)
    stored, _ = apply_load(fresh_dir(spark, "scd2"), hist, snaps, SCD2_AS_OF)
    return stored


def _replayed(spark: SparkSession, tables_dir: str):
    from lakewarden.plans.history import replay

    snaps, hist = _sku(spark, tables_dir)
    return snaps, replay(fresh_dir(spark, "scd2"), hist, snaps)


def scd2_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly snapshot applied in order; the final history."""
    return _replayed(spark, tables_dir)[1][0]


def scd2_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed, unchanged, missing and set-aside keys per monthly load."""
    from lakewarden.plans.history import change_summary

    snaps, (_, loads) = _replayed(spark, tables_dir)
    return change_summary(spark, snaps, loads)


def scd2_key_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, first and latest start and current value per key after all loads."""
    return scd2.key_lifecycle(_replayed(spark, tables_dir)[1][0])


def scd2_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history as it stood at 2023-11-15."""
    return scd2.as_of_view(load_table(spark, tables_dir, "sku_history"), "2023-11-15 00:00:00")


def scd2_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the stored history that break an SCD2 invariant."""
    return scd2.history_check(load_table(spark, tables_dir, "sku_history"))


def scd2_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with one unbroken line of versions per key, as a new version."""
    from lakewarden.plans.history import repair_history

    return repair_history(fresh_dir(spark, "scd2"), load_table(spark, tables_dir, "sku_history"))


def snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows that cannot load: one key with two values in one snapshot."""
    return scd2.snapshot_quarantine(load_table(spark, tables_dir, "sku_snapshots"))


# -- run log -------------------------------------------------------------------------------

RUNLOG_AS_OF = "2025-01-01 00:00:00"


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed outcome per job and pipeline run, from the delivered messages."""
    return runlog.run_outcomes(load_table(spark, tables_dir, "run_payloads"))


def run_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole seconds each job ran."""
    return runlog.run_duration(runlog.run_outcomes(load_table(spark, tables_dir, "run_payloads")))


def append_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored run log after appending new outcomes with continuing ids."""
    from lakewarden.plans.runlog_job import log_outcomes, open_log

    work = fresh_dir(spark, "runlog")
    log_outcomes(
        load_table(spark, tables_dir, "run_payloads"), f"{work}/execution_log", work, RUNLOG_AS_OF,
        seed=load_table(spark, tables_dir, "execution_log"),
    )
    return open_log(spark, f"{work}/execution_log")


def run_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs, failures, first failure and length of every pipeline run in the log."""
    return runlog.run_overview(append_run_log(spark, tables_dir))


def failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chat alert per failed job outcome."""
    return runlog.failure_alerts(runlog.run_outcomes(load_table(spark, tables_dir, "run_payloads")), RUNLOG_AS_OF)


def log_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logging job: rows it adds to the stored log (with quarantine and alerts)."""
    from lakewarden.plans.runlog_job import log_outcomes

    work = fresh_dir(spark, "runlog")
    return log_outcomes(
        load_table(spark, tables_dir, "run_payloads"), f"{work}/execution_log", work, RUNLOG_AS_OF,
        seed=load_table(spark, tables_dir, "execution_log"),
    )


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome messages delivered more than an hour after the job ended."""
    return runlog.late_payloads(load_table(spark, tables_dir, "run_payloads"), 3600)


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more consecutive failures of one job."""
    return runlog.failure_streaks(load_table(spark, tables_dir, "execution_log"))


def run_log_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures and durations per day and job, with day totals."""
    return runlog.daily_summary(load_table(spark, tables_dir, "execution_log"))


def run_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure percentage per job and month."""
    return runlog.failure_rate(load_table(spark, tables_dir, "execution_log"))


def run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per job."""
    return runlog.duration_quantiles(load_table(spark, tables_dir, "execution_log"))


def slowest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five longest runs of each job."""
    return runlog.slowest_runs(load_table(spark, tables_dir, "execution_log"), 5)
