"""Versioned Parquet tables on any Hadoop-compatible filesystem.

Without a table format that supports MERGE, a stored table is a folder of
versions ``v=00000000``, ``v=00000001``... Each version is written whole by
Spark's file committer, which leaves a ``_SUCCESS`` marker only when every task
has committed. Readers take the highest version with a marker, so a writer that
dies mid-way leaves the previous version in force and a rerun simply writes the
next one. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, replacing what it held."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of one small file, or None without it."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly in ``folder``, none if it is missing."""
    fs, hpath, _ = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Path below ``folder`` and bytes of every file in it, at any depth."""
    fs, hpath, _ = _fs(spark, folder)
    found, root = {}, fs.getFileStatus(hpath).getPath().toUri().getPath()
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found[status.getPath().toUri().getPath()[len(root) + 1 :]] = status.getLen()
    return found


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the folders above ``target``."""
    fs, hpath, jvm = _fs(spark, target)
    fs.mkdirs(hpath.getParent())
    if fs.exists(hpath) or not fs.rename(jvm.org.apache.hadoop.fs.Path(source), hpath):
        raise OSError(f"cannot move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file."""
    fs, hpath, jvm = _fs(spark, target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, jvm.org.apache.hadoop.fs.Path(source), fs, hpath, False, conf)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` that finished writing, ascending."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
            if fs.exists(marker):
                try:
                    out.append(int(name[2:]))
                except ValueError:
                    continue
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:08d}"


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version, or None when there is none."""
    v = latest_version(spark, table_dir)
    return None if v is None else spark.read.parquet(version_path(table_dir, v))


def write_version(df: DataFrame, table_dir: str) -> tuple[int, DataFrame]:
    """Write ``df`` as the next version and return (version, the version read back).

    A half-written folder from a failed attempt has no marker and is replaced.
    """
    spark = df.sparkSession
    latest = latest_version(spark, table_dir)
    version = 0 if latest is None else latest + 1
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    return version, spark.read.parquet(path)


def save_table(df: DataFrame, table_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the next version and let the SQL table ``name`` point to it."""
    spark = df.sparkSession
    version, stored = write_version(df, table_dir)
    path = version_path(table_dir, version)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet")
    return stored
