"""Preparation steps shared by every report: projection, null fills, anchor date and join.

Each function is DataFrame in, DataFrame out. Columns are always selected by name, so wider
inputs and any column order are accepted and a missing column fails at analysis time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import age_in_months, subcategory, utc_wall_clock
from tillroll.schema import ITEM_COLUMNS, OTHER, RECEIPT_COLUMNS


def project_receipts(raw: DataFrame) -> DataFrame:
    """Keep the eight receipt columns the reports use, by name."""
    return raw.select(*RECEIPT_COLUMNS)


def project_items(raw: DataFrame) -> DataFrame:
    """Keep the seven line columns the reports use, by name."""
    return raw.select(*ITEM_COLUMNS)


def fill_category(items: DataFrame) -> DataFrame:
    """A missing ``CATEGORY`` becomes ``'Other'``; empty text and real ``'Other'`` stay."""
    return items.fillna(OTHER, subset=["CATEGORY"])


def fill_state(receipts: DataFrame) -> DataFrame:
    """A missing ``STORE_STATE`` becomes ``'Other'``; no trimming or case folding."""
    return receipts.fillna(OTHER, subset=["STORE_STATE"])


def utc_purchase_times(receipts: DataFrame) -> DataFrame:
    """``RECEIPT_PURCHASE_DATE`` as a timestamp: a day means its midnight in UTC, and a time without
    a zone is a time in UTC, whatever the session's time zone."""
    kind = receipts.schema["RECEIPT_PURCHASE_DATE"].dataType
    if not isinstance(kind, (T.DateType, T.TimestampNTZType)):
        return receipts
    local = F.col("RECEIPT_PURCHASE_DATE").cast("timestamp")
    return receipts.withColumn("RECEIPT_PURCHASE_DATE", F.from_utc_timestamp(local, F.current_timezone()))


def with_subcategory(items: DataFrame) -> DataFrame:
    """Add ``SUB_CATEGORY`` from the filled ``CATEGORY`` path."""
    return items.withColumn("SUB_CATEGORY", subcategory(F.coalesce(F.col("CATEGORY"), F.lit(OTHER))))


def latest_purchase_date(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """One row, ``MAX_DATE``: the latest purchase among receipts that have at least one line.

    Receipts without lines do not move the anchor. The line side is reduced to distinct ids
    before the shuffle (map-side partial aggregation), and only the id and date of receipts
    travel. :func:`anchor_date` gives the same value without any shuffle in almost all cases.
    """
    with_lines = items.select(F.col("REWARDS_RECEIPT_ID").alias("RECEIPT_ID")).distinct()
    return (
        receipts.select("RECEIPT_ID", "RECEIPT_PURCHASE_DATE")
        .join(with_lines, "RECEIPT_ID", "left_semi")
        .agg(F.max("RECEIPT_PURCHASE_DATE").alias("MAX_DATE"))
    )


# Number of latest receipts probed for lines when resolving the anchor date. The top-k keeps
# this many rows per map task and merges them in one task, so it stays small; with a few
# percent of receipts lacking lines, the fallback is practically never taken.
ANCHOR_PROBE_SIZE = 32


def probe_anchor_micros(receipts: DataFrame, items: DataFrame, probe_size: int = ANCHOR_PROBE_SIZE) -> int | None:
    """Anchor date in epoch microseconds from the ``probe_size`` latest receipts, or None.

    The latest receipts come from a per-task top-k; their ids (at most ``probe_size``) are
    looked up in the lines with a literal ``IN`` filter, which the Parquet scan receives as a
    pushed filter and can answer from row-group statistics. If any probed receipt has lines,
    the latest of those is the anchor: every receipt outside the probe is no later than all
    receipts inside it. None means no probed receipt has lines and the full semi-join must
    decide. Both results brought to the driver are bounded by ``probe_size`` rows.
    """
    latest = (
        receipts.where(F.col("RECEIPT_PURCHASE_DATE").isNotNull())
        .select("RECEIPT_ID", F.unix_micros("RECEIPT_PURCHASE_DATE").alias("micros"))
        .orderBy(F.col("micros").desc())
        .limit(int(probe_size))
        .collect()
    )
    ids = sorted({row.RECEIPT_ID for row in latest if row.RECEIPT_ID is not None})
    if not ids:
        return None
    found = items.where(F.col("REWARDS_RECEIPT_ID").isin(ids)).select("REWARDS_RECEIPT_ID").distinct()
    with_lines = {row.REWARDS_RECEIPT_ID for row in found.collect()}
    dates = [row.micros for row in latest if row.RECEIPT_ID in with_lines]
    return max(dates) if dates else None


def anchor_date_and_micros(
    receipts: DataFrame, items: DataFrame, probe_size: int = ANCHOR_PROBE_SIZE
) -> tuple[Column, int | None]:
    """The anchor as a column, and its value in epoch microseconds when the probe found it.

    Uses :func:`probe_anchor_micros`; only when the probe finds no lines does the plan fall
    back to the full semi-join of :func:`latest_purchase_date`, as a scalar subquery (value
    None). The probe runs two small Spark jobs when this is called.
    """
    micros = probe_anchor_micros(receipts, items, probe_size)
    if micros is None:
        return latest_purchase_date(receipts, items).scalar(), None
    return F.timestamp_micros(F.lit(micros)), micros


def anchor_date(receipts: DataFrame, items: DataFrame, probe_size: int = ANCHOR_PROBE_SIZE) -> Column:
    """The anchor of :func:`latest_purchase_date` as a column, resolved without a shuffle."""
    return anchor_date_and_micros(receipts, items, probe_size)[0]


def window_start_micros(anchor_micros: int, months: int) -> int | None:
    """A pushable lower bound on purchase dates that can be N months old at the anchor.

    Start of the UTC month ``months + 1`` months before the anchor's month: any earlier date
    lies at least ``months + 2`` calendar months back, so its month age exceeds
    ``months + 1`` and the exact test drops it anyway. None if that lies before year 1.
    """
    anchor = datetime.fromtimestamp(anchor_micros / 1_000_000, tz=timezone.utc)
    index = anchor.year * 12 + anchor.month - 1 - (int(months) + 1)
    if index < 12:
        return None
    start = datetime(index // 12, index % 12 + 1, 1, tzinfo=timezone.utc)
    return int(start.timestamp()) * 1_000_000


def month_age(df: DataFrame, anchor: Column, date_col: str = "RECEIPT_PURCHASE_DATE") -> Column:
    """Rounded age in months of ``date_col`` at ``anchor``, on UTC calendar dates."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return age_in_months(utc_wall_clock(anchor, tz), utc_wall_clock(F.col(date_col), tz))


def with_purchase_age(receipts: DataFrame, anchor: Column) -> DataFrame:
    """Add ``MAX_DATE`` (the anchor) and ``DATE_DIFF`` (rounded month age) to every receipt."""
    return receipts.withColumn("MAX_DATE", anchor).withColumn(
        "DATE_DIFF", month_age(receipts, F.col("MAX_DATE"))
    )


def filter_recent_months(
    receipts: DataFrame, anchor: Column, months: int, anchor_micros: int | None = None
) -> DataFrame:
    """Receipts whose rounded month age before ``anchor`` is at most ``months``.

    Adds ``DATE_DIFF``. Null dates drop out. ``months = 0`` keeps about half a month. When
    the anchor's value is known, a plain date bound implied by the test is added as well, so
    the Parquet scan can skip row groups and partitions that are too old.
    """
    aged = receipts.withColumn("DATE_DIFF", month_age(receipts, anchor))
    start = None if anchor_micros is None else window_start_micros(anchor_micros, months)
    if start is not None:
        aged = aged.where(F.col("RECEIPT_PURCHASE_DATE") >= F.timestamp_micros(F.lit(start)))
    return aged.where(F.col("DATE_DIFF") <= F.lit(float(months)))


def join_receipt_items(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Inner equi-join of receipts to their lines; repeats on either side multiply.

    The right key is dropped, so the result has the receipt columns followed by the line
    columns. Spark picks broadcast or sort-merge from runtime sizes; adaptive execution splits
    a skewed receipt id.
    """
    joined = receipts.join(items, receipts["RECEIPT_ID"] == items["REWARDS_RECEIPT_ID"], "inner")
    return joined.drop(items["REWARDS_RECEIPT_ID"])
