"""Receipts that still wait for their lines, reported while both arrive.

The stream keeps for every receipt id its first scan and whether a line has come. Each batch passes on
the ids that it touched. They are put together with the receipts that had no line so far: those that
have waited too long by the latest scan are reported, and a line that comes later withdraws the report.
What the batches report lies under their ids, so that a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.jobs import delete_path
from tillroll.schema import ITEMS_TABLE_SCHEMA, RECEIPTS_TABLE_SCHEMA
from tillroll.streaming.live import KEEP_REPLACED, stream_session

DAY_MICROS = 86_400_000_000
CHANGES = "RECEIPT_ID string, WHAT string, AT long"
SCANNED, REPORTED, WITHDRAWN = "scanned", "reported", "withdrawn"
_WITHOUT_LINES = "RECEIPT_ID string, SINCE long, REPORTED boolean"


class _Watch:
    """Takes the ids that each batch touched and writes what changes for them under ``work``."""

    def __init__(self, work: str, days: int):
        self.work, self.days = work, days
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        latest = batch.agg(F.max("LAST")).first()[0]
        ids = batch.select("RECEIPT_ID", "SINCE", F.lit(False).alias("REPORTED"), "LINED")
        if batch_id > 0:
            before = spark.read.schema(CHANGES).parquet(f"{self.work}/changes/batch_id={batch_id - 1}").where(F.col("WHAT") == SCANNED)
            latest = max((t for t in (latest, before.agg(F.max("AT")).first()[0]) if t is not None), default=None)
            held = spark.read.schema(_WITHOUT_LINES).parquet(f"{self.work}/without-lines/batch-{batch_id - 1}")
            ids = ids.unionByName(held.withColumn("LINED", F.lit(False)))
        ids = ids.groupBy("RECEIPT_ID").agg(F.min("SINCE").alias("SINCE"), F.bool_or("REPORTED").alias("REPORTED"), F.bool_or("LINED").alias("LINED"))
        due = F.coalesce(F.lit(latest).cast("long") - F.col("SINCE") > self.days * DAY_MICROS, F.lit(False))
        ids = ids.withColumn("WHAT", F.when(F.col("LINED") & F.col("REPORTED"), WITHDRAWN).when(~F.col("LINED") & ~F.col("REPORTED") & due, REPORTED)).persist()

        kept = f"{self.work}/without-lines/batch-{batch_id}"
        waits = ids.where("NOT LINED AND SINCE IS NOT NULL")
        waits.select("RECEIPT_ID", "SINCE", (F.col("REPORTED") | due).alias("REPORTED")).write.mode("overwrite").parquet(kept)
        scanned = spark.range(1).select(F.lit(None).cast("string").alias("RECEIPT_ID"), F.lit(SCANNED).alias("WHAT"), F.lit(latest).cast("long").alias("AT"))
        changes = ids.where("WHAT IS NOT NULL").select("RECEIPT_ID", "WHAT", F.col("SINCE").alias("AT")).unionByName(scanned)
        changes.write.mode("overwrite").parquet(f"{self.work}/changes/batch_id={batch_id}")
        ids.unpersist()
        batch.unpersist()
        self.written.append(kept)
        if len(self.written) > KEEP_REPLACED:
            delete_path(spark, self.written.pop(0))


def start_waiting_receipts(
    spark: SparkSession, receipts_source: str, items_source: str, work: str, days: int = 30,
    max_files_per_trigger: int = 1, available_now: bool = False, processing_time: str = "1 minute", state_partitions: int | None = None,
) -> StreamingQuery:
    """Watch folders that receive Parquet files of receipts and of lines, and report under ``work``.

    Receipts arrive in the order of their scans; lines in any, before or long after their receipt. A
    restart resumes from the progress under ``work``. ``state_partitions`` chooses over how many
    partitions the receipts' states are spread, for good.
    """
    session = stream_session(spark, state_partitions)

    def read(schema, path):
        return session.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(path)

    receipts = read(RECEIPTS_TABLE_SCHEMA, receipts_source).select("RECEIPT_ID", F.unix_micros("SCANNED_AT").alias("MICROS"))
    lines = read(ITEMS_TABLE_SCHEMA, items_source).select(F.col("REWARDS_RECEIPT_ID").alias("RECEIPT_ID"), F.lit(None).cast("long").alias("MICROS"))
    touched = receipts.unionByName(lines).groupBy("RECEIPT_ID").agg(
        F.min("MICROS").alias("SINCE"), F.max("MICROS").alias("LAST"), F.bool_or(F.col("MICROS").isNull()).alias("LINED"))
    writer = touched.writeStream.outputMode("update").foreachBatch(_Watch(work, days)).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_waiting_receipts(spark: SparkSession, work: str, days: int = 30) -> DataFrame:
    """Receipts without lines more than ``days`` days before the latest scan, as of the last batch.

    ``RECEIPT_ID``, ``WAITING_SINCE`` (its first scan) and ``WAITING_DAYS`` (whole days until the latest scan).
    """
    changes = spark.read.schema(CHANGES + ", batch_id long").parquet(f"{work}/changes")
    latest = changes.where(F.col("WHAT") == SCANNED).agg(F.max("AT")).scalar()
    last = changes.where(F.col("WHAT") != SCANNED).groupBy("RECEIPT_ID").agg(F.max_by("WHAT", "batch_id").alias("WHAT"), F.min("AT").alias("AT"))
    waited = latest - F.col("AT")
    return last.where((F.col("WHAT") == REPORTED) & (waited > days * DAY_MICROS)).select(
        "RECEIPT_ID", F.timestamp_micros("AT").alias("WAITING_SINCE"), F.floor(waited / DAY_MICROS).alias("WAITING_DAYS"))
