"""Receipts and lines stored by receipt id, so that joining them moves no row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECEIPTS, ITEMS = "receipts", "receipt_items"
LINES_PER_BUCKET = 1_000_000


def buckets_for(items: DataFrame) -> int:
    """Enough buckets for one of these lines' to fit in a task, and eight at least."""
    return max(8, -(-items.count() // LINES_PER_BUCKET))


def write_bucketed(receipts: DataFrame, items: DataFrame, name: str, buckets: int) -> None:
    """Store both as tables ``<name>_receipts`` and ``<name>_receipt_items`` in the session's catalog.

    Rows of one receipt lie in equally numbered buckets, sorted by its id. Choose ``buckets`` so that
    one of the lines' fits in a task, some 200 MB. Existing tables are an error.
    """
    for df, part, key in ((receipts, RECEIPTS, "RECEIPT_ID"), (items, ITEMS, "REWARDS_RECEIPT_ID")):
        # Dealt out like the buckets, so that each is written as one file.
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(f"{name}_{part}")


def read_bucketed(spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame]:
    """Receipts and lines as stored; any join on the receipt id reads matching buckets side by side."""
    return spark.table(f"{name}_{RECEIPTS}"), spark.table(f"{name}_{ITEMS}")
