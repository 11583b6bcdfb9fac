"""Cleaning steps for exported receipts: latest version per receipt, normalised names.

The receipt export repeats a receipt when it is scanned again, with a later ``SCANNED_AT``,
another status and sometimes a changed total, and spells stores and states in case and
blank variants. These steps are opt-in; the reports themselves keep rows and text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie-break of versions scanned at the same instant, after the scan time.
VERSION_TIE_BREAK = (
    "RECEIPT_STATUS",
    "RECEIPT_TOTAL",
    "RECEIPT_PURCHASE_DATE",
    "USER_ID",
    "STORE_NAME",
    "STORE_CITY",
    "STORE_STATE",
    "RECEIPT_ITEM_COUNT",
)


def latest_receipt_versions(receipts: DataFrame) -> DataFrame:
    """One row per ``RECEIPT_ID``: the version with the latest ``SCANNED_AT``.

    Exact repeats collapse into one row. Versions scanned at the same instant are ordered by
    the other columns in :data:`VERSION_TIE_BREAK` (ascending, nulls last), so the choice is
    fixed. Ids are almost unique, so each row is shuffled and sorted once and nothing is combined
    before.
    """
    ties = [F.asc_nulls_last(c) for c in VERSION_TIE_BREAK if c in receipts.columns]
    versions = Window.partitionBy("RECEIPT_ID").orderBy(F.desc_nulls_last("SCANNED_AT"), *ties)
    return receipts.withColumn("__version", F.row_number().over(versions)).where("__version = 1").drop("__version")


def normalize_store_names(receipts: DataFrame) -> DataFrame:
    """Trim and upper-case ``STORE_NAME`` and ``STORE_STATE`` (an empty result becomes null)."""
    def clean(name):
        text = F.upper(F.trim(F.col(name)))
        return F.when(text != "", text).alias(name)

    return receipts.select(
        *[clean(c) if c in ("STORE_NAME", "STORE_STATE") else F.col(c) for c in receipts.columns]
    )
