"""lakewarden: look after a data lake with Spark.

The package catalogs folders of mixed-format files, profiles their rows and
nulls, fingerprints schemas and reports drift, discovers Parquet tables and
their likely keys, drafts a table registry, keeps type 2 slowly changing
dimension history, and turns job outcome messages into a run log with failure
alerts.

Every operation is a plain function over DataFrames or Columns built on the
public Spark API. Nothing runs at import time.

Sub-packages:

* ``functions`` - Column expressions (paths, sizes, fingerprints, JSON, time).
* ``sources`` - loading tables, the lake listing and real file readers.
* ``operators`` - DataFrame transformations, one per catalog or report output.
* ``plans`` - multi-step jobs that write stored results (catalog, history, log).
* ``streaming`` - Structured Streaming versions of the catalog, SCD2 and log jobs.
* ``jobs`` - ready-made ``(spark, tables_dir)`` entry points with default parameters.
"""

__version__ = "0.1.0"
