"""Keep the lake catalog current as listing entries arrive on a stream.

The stored catalog is split into ``buckets`` by a hash of ``file_path``. Each
micro-batch:

1. stores its listing rows under ``listing/batch_id=N/bucket=K``;
2. finds the buckets it touched and rebuilds the catalog rows of just the
   touched paths from every listing row received for them (the latest
   ``listed_at`` wins, whatever the arrival order); reads, fields and cells
   are static lookup tables, filtered to those paths before any join. The cells
   are read once per job and kept as counts and first rows of each file;
3. writes the touched buckets, with the rebuilt rows replacing the old ones,
   as version ``N`` (``catalog/v=N/bucket=K``) and records them in a small
   manifest (``manifest/batch_id=N``).

A batch therefore reads and rewrites only the buckets it touched, not the
whole catalog. Everything a batch writes is named by its batch id and
computed from versions older than it, so a batch replayed after a restart
rewrites the same folders. There is no watermark: a listing row that arrives
weeks late still updates its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators import catalog as cat
from lakewarden.sources import store
from lakewarden.sources.listing import current_listing
from lakewarden.sources.tables import materialize


class CatalogStream:
    def __init__(self, spark: SparkSession, root: str, reads: DataFrame, fields: DataFrame, cells: DataFrame,
                 as_of: str = cat.DEFAULT_AS_OF, n: int = 5, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reads, self.fields = reads, fields
        self.counted = materialize(cat.cell_counts(cells), "counts")
        self.first = materialize(cat.first_cells(cells, n), "first-cells")
        self.as_of, self.n, self.buckets = as_of, n, buckets

    def bucket_of(self, path_col: str = "file_path"):
        return F.pmod(F.xxhash64(F.col(path_col)), F.lit(self.buckets)).cast("int")

    def _manifest(self, before_batch: int | None = None) -> dict[int, int]:
        """bucket -> newest version holding it (older than ``before_batch``)."""
        path = f"{self.root}/manifest"
        if not store.exists(self.spark, path):
            return {}
        m = self.spark.read.parquet(path)
        if before_batch is not None:
            m = m.where(F.col("version") < before_batch)
        return {r["bucket"]: r["v"] for r in m.groupBy("bucket").agg(F.max("version").alias("v")).collect()}

    def _bucket_rows(self, manifest: dict[int, int], buckets: list[int]) -> DataFrame | None:
        paths = [f"{self.root}/catalog/v={manifest[b]}/bucket={b}" for b in buckets if b in manifest]
        return self.spark.read.parquet(*paths) if paths else None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        listing_dir = f"{self.root}/listing"
        batch.withColumn("bucket", self.bucket_of()).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{listing_dir}/batch_id={batch_id}"
        )
        mine = spark.read.parquet(f"{listing_dir}/batch_id={batch_id}")
        touched_buckets = sorted(r["bucket"] for r in mine.select("bucket").distinct().collect())
        if not touched_buckets:
            return
        touched = mine.select("file_path").distinct()
        received = (
            spark.read.parquet(listing_dir)
            .where(F.col("bucket").isin(touched_buckets) & (F.col("batch_id") <= batch_id))
            .drop("batch_id", "bucket")
        )
        files = materialize(current_listing(received.join(touched, "file_path", "left_semi")), "files")
        fresh = cat.build_catalog(
            files,
            self.reads.join(touched, "file_path", "left_semi"),
            self.fields.join(touched, "file_path", "left_semi"),
            self.first.join(touched, "file_path", "left_semi"),
            self.as_of,
            self.n,
            counted=self.counted.join(touched, "file_path", "left_semi"),
        )
        manifest = self._manifest(before_batch=batch_id)
        old = self._bucket_rows(manifest, touched_buckets)
        new = fresh if old is None else old.join(touched, "file_path", "left_anti").unionByName(fresh)
        new.withColumn("bucket", self.bucket_of()).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.root}/catalog/v={batch_id}"
        )
        spark.createDataFrame([(b, batch_id) for b in touched_buckets], "bucket int, version bigint").write.mode(
            "overwrite"
        ).parquet(f"{self.root}/manifest/batch_id={batch_id}")

    def run(self, listing_stream: DataFrame, checkpoint: str) -> DataFrame:
        q = (
            listing_stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.catalog()

    def catalog(self) -> DataFrame:
        """The whole stored catalog: each bucket at its newest version."""
        manifest = self._manifest()
        rows = self._bucket_rows(manifest, sorted(manifest))
        if rows is None:
            return self.spark.createDataFrame([], "file_path string").where(F.lit(False))
        return rows
