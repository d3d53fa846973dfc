"""Apply SKU snapshots to the history as they arrive on a stream.

Rows of one snapshot share a ``snapshot_at``. A snapshot is complete once a row
of a later snapshot has arrived, or when the stream ends (:meth:`finish`).
Each micro-batch stores its rows by batch id, then applies every snapshot that
became complete, oldest first, each as one SCD2 load writing a new history
version. Rows arriving for a snapshot already applied are set aside.

Restart safety: the applied snapshots are read back from the history's own
load records, and a batch replayed after a crash overwrites its stored rows,
so no snapshot is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.plans import history as hist
from lakewarden.sources import store


class SkuHistoryStream:
    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self.history_dir = f"{self.root}/history"

    def _applied(self) -> list:
        path = f"{self.root}/applied"
        if not store.exists(self.spark, path):
            return []
        return sorted(r[0] for r in self.spark.read.parquet(path).select("snapshot_at").distinct().collect())

    def _received(self) -> DataFrame | None:
        path = f"{self.root}/received"
        return self.spark.read.parquet(path) if store.exists(self.spark, path) else None

    def _apply_complete(self, include_last: bool) -> None:
        received = self._received()
        if received is None:
            return
        applied = self._applied()
        last = applied[-1] if applied else None
        pending = received if last is None else received.where(F.col("snapshot_at") > F.lit(last))
        times = sorted(r[0] for r in pending.select("snapshot_at").distinct().collect())
        ready = times if include_last else times[:-1]
        for t in ready:
            snap = pending.where(F.col("snapshot_at") == F.lit(t)).drop("batch_id")
            hist.apply_load(self.history_dir, self.initial, snap, hist._text(t))
            self.spark.createDataFrame([(t,)], "snapshot_at timestamp_ntz").write.mode("append").parquet(f"{self.root}/applied")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        applied = self._applied()
        rows = batch.withColumn("batch_id", F.lit(batch_id))
        if applied:
            late = rows.where(F.col("snapshot_at") <= F.lit(applied[-1]))
            late.write.mode("overwrite").parquet(f"{self.root}/set_aside/batch_id={batch_id}")
            rows = rows.where(F.col("snapshot_at") > F.lit(applied[-1]))
        rows.drop("batch_id").write.mode("overwrite").parquet(f"{self.root}/received/batch_id={batch_id}")
        self._apply_complete(include_last=False)

    def run(self, snapshot_stream: DataFrame, checkpoint: str, end_of_stream: bool = True) -> DataFrame:
        """Process everything available. With ``end_of_stream`` the newest
        snapshot counts as complete and is applied too; without it (a stop
        before more data arrives) it waits for the next run."""
        q = (
            snapshot_stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if end_of_stream:
            return self.finish()
        return self.history()

    def history(self) -> DataFrame:
        stored = hist.read_history(self.spark, self.history_dir)
        return self.initial if stored is None else stored

    def finish(self) -> DataFrame:
        """End of stream: the last snapshot is complete too. Returns the history."""
        self._apply_complete(include_last=True)
        return self.history()
