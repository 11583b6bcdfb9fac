"""Continuous ingestion of uploaded CSV files into Parquet tables.

The stream carries only the paths of new files. Each batch reads its files as lines, split over tasks
however large a file is, binds them by their own headers and types them exactly as the batch upload
scan does. Its rows lie under the batch's id, so a replayed batch replaces itself and every file
counts once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.schema import ITEM_SCHEMA, RECEIPT_SCHEMA
from tillroll.sources.csv import literal_path
from tillroll.sources.uploads import read_upload_files

_SCHEMAS = {"receipts": RECEIPT_SCHEMA, "items": ITEM_SCHEMA}


def start_upload_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    kind: str,
    max_files_per_trigger: int = 1,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start adding the typed rows of new upload files under ``source`` to the table ``target``.

    ``kind`` is ``'receipts'`` or ``'items'``. ``available_now=True`` processes what is there and
    stops (for scheduled runs); otherwise the query polls every ``processing_time``. A batch's paths
    pass through the driver, at most ``max_files_per_trigger`` of them.
    """
    if kind not in _SCHEMAS:
        raise ValueError(f"unknown kind of upload {kind!r}; expected one of {', '.join(_SCHEMAS)}")
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    files = reader.option("maxFilesPerTrigger", int(max_files_per_trigger)).load(source).select("path")

    def add(batch: DataFrame, batch_id: int) -> None:
        paths = [literal_path(row.path) for row in batch.collect()]
        if paths:
            rows = read_upload_files(batch.sparkSession, paths, kind, infer=False)
            rows.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = files.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """The rows taken in so far."""
    return spark.read.schema(_SCHEMAS[kind]).parquet(target).select(_SCHEMAS[kind].names)
