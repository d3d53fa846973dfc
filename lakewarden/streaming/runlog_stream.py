"""Log job outcomes continuously as messages arrive on a stream.

Which outcomes are already logged is keyed state of the streaming query: one
aggregate per run and job, kept in Spark's state store. The log as it was before
the stream enters that state once, as a second source of the first micro-batch,
so no later batch reads the log again. The state never expires, since a message
may be delivered again after any time; it grows with the number of jobs run and
lies on the executors' disks (RocksDB), not in their memory.

New outcomes reach ``foreachBatch``, which writes their log rows and alerts to
folders named by the batch id. A batch replayed after a restart overwrites its own
folders, so nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators import runlog
from lakewarden.plans.runlog_job import EMPTY_LOG, open_log
from lakewarden.sources import store

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_outcomes(payloads: DataFrame, logged: DataFrame) -> DataFrame:
    """The outcomes of a payload stream that neither an earlier micro-batch nor the
    stream ``logged`` holds: one per run and job, the earliest delivery of its batch.

    Within a micro-batch the current time is one value, which a replay of the batch
    keeps. A run and job is new if the first and the last batch it was seen in agree.
    """
    arrived = runlog.parsed_payloads(payloads).where("valid").drop("valid").withColumn("logged", F.lit(False))
    known = logged.select("pipeline_run_id", "notebook_name", F.lit(True).alias("logged"))
    seen = arrived.unionByName(known, allowMissingColumns=True).withColumn("batch_time", F.current_timestamp())
    jobs = seen.groupBy("pipeline_run_id", "notebook_name").agg(
        runlog.earliest_delivery().alias("first"), F.bool_or("logged").alias("logged"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"),
    )
    new = jobs.where("first_batch = last_batch and not logged")
    return new.select("pipeline_run_id", "notebook_name", *[f"first.{name}" for name in runlog.OUTCOME_COLUMNS[2:]])


class RunLogStream:
    """What the streaming logger stores under ``root``:

    * ``seed`` - the log as it was before the stream, empty if none was given,
    * ``outcomes/batch_id=N`` - outcomes that batch N saw first,
    * ``rows/batch_id=N`` - log rows added by batch N,
    * ``last_id/N`` - the largest log id after batch N,
    * ``alerts/batch_id=N`` - alerts for batch N's failed rows,
    * ``quarantine`` - payloads that did not parse.

    A folder and the checkpoint given to ``run`` belong together.
    """

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        open_log(spark, self.root, seed)

    def _seed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/seed").select(*runlog.LOG_COLUMNS)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if store.exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def added_rows(self) -> DataFrame:
        """Log rows that the stream added."""
        return self._read("rows", EMPTY_LOG).select(*runlog.LOG_COLUMNS)

    def log(self) -> DataFrame:
        """The whole log."""
        return self._seed().unionByName(self.added_rows())

    def alerts(self) -> DataFrame:
        """One alert per failed outcome that the stream added."""
        columns = "pipeline_run_id string, notebook_name string, error_message string, alert_json string"
        return self._read("alerts", columns).drop("batch_id")

    def quarantined(self) -> DataFrame:
        """Payloads that did not parse."""
        return self._read("quarantine", "pipeline_run_id string, delivered_at timestamp_ntz, payload string")

    def process_batch(self, outcomes: DataFrame, batch_id: int) -> None:
        """Write the log rows and alerts of one micro-batch's new outcomes."""
        part = f"batch_id={batch_id}"
        # Stored first, as each further use would run the stateful query again.
        outcomes.write.mode("overwrite").parquet(f"{self.root}/outcomes/{part}")
        stored = self.spark.read.schema(outcomes.schema).parquet(f"{self.root}/outcomes/{part}")
        before = store.read_text(self.spark, f"{self.root}/last_id/{batch_id - 1}")
        last_id = runlog.largest_id(self._seed()) if before is None else int(before)
        now = F.convert_timezone(None, F.lit("UTC"), F.current_timestamp())
        runlog.log_rows(stored, last_id, now).write.mode("overwrite").parquet(f"{self.root}/rows/{part}")
        rows = self.spark.read.schema(EMPTY_LOG).parquet(f"{self.root}/rows/{part}")
        message = runlog.alert_json(F.col("pipeline_run_id"), F.col("notebook_name"), F.col("error_message"), runlog.utc_text(F.col("logged_at")))
        alerts = rows.where("status = 'FAILED'").select("pipeline_run_id", "notebook_name", "error_message", message.alias("alert_json"))
        alerts.write.mode("overwrite").parquet(f"{self.root}/alerts/{part}")
        store.write_text(self.spark, f"{self.root}/last_id/{batch_id}", str(max(last_id, runlog.largest_id(rows))))

    def run(self, payload_stream: DataFrame, checkpoint: str) -> None:
        """Process everything available on the stream, then stop."""
        seed = self.spark.readStream.schema(self._seed().schema).parquet(f"{self.root}/seed")
        provider = self.spark.conf.get(_PROVIDER)
        self.spark.conf.set(_PROVIDER, _ROCKSDB)
        try:
            logger = (
                new_outcomes(payload_stream, seed).writeStream.outputMode("update").foreachBatch(self.process_batch)
                .option("checkpointLocation", f"{checkpoint}/outcomes").trigger(availableNow=True).start()
            )
        finally:
            self.spark.conf.set(_PROVIDER, provider)
        unparsed = (
            runlog.quarantine(payload_stream).writeStream.format("parquet").option("path", f"{self.root}/quarantine")
            .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start()
        )
        logger.awaitTermination()
        unparsed.awaitTermination()
