"""Loading the input tables and choosing where stored results go."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Private folders made for local sessions that had no spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, checkpoints and stream state.

    It is the session's ``spark.checkpoint.dir``, which on a cluster must name a
    folder every executor can reach. Only a local session without one gets a
    fresh private folder, so tests and single-machine runs work unconfigured.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for stored results")
        root = tempfile.mkdtemp(prefix="lakewarden-")
        _LOCAL_ROOTS[sc.applicationId] = root
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            pass
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the storage root for one run's output."""
    base = os.path.join(storage_root(spark), *parts)
    if "://" not in base:
        os.makedirs(base, exist_ok=True)
        return tempfile.mkdtemp(prefix="run-", dir=base)
    import uuid

    return f"{base}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the storage root and read
    it back.

    Used for small per-file or per-table frames that several later steps
    reuse: the plan is computed once, lineage is cut, and, unlike an RDD
    checkpoint, the Parquet relation keeps real size statistics, so Spark can
    still broadcast it into joins with large tables.
    """
    spark = df.sparkSession
    path = f"{fresh_dir(spark, 'stages')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
