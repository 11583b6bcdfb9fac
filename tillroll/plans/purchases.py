"""The recent purchases table every report reads.

Plan shape: the anchor date is resolved first by a bounded probe (see
:func:`tillroll.operators.prepare.anchor_date`); receipts are aged and filtered against it
before the join, lines get their sub-category before the join, and the join itself is a plain
equi-join left to Spark's planner (sort-merge at scale, broadcast when a side is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.prepare import (
    fill_category,
    fill_state,
    filter_recent_months,
    join_receipt_items,
    anchor_date_and_micros,
    project_items,
    project_receipts,
    utc_purchase_times,
    with_subcategory,
)
from tillroll.schema import PURCHASE_COLUMNS


def purchases_with_age(receipts: DataFrame, items: DataFrame, months: int) -> DataFrame:
    """:func:`recent_purchases` with the rounded month age ``DATE_DIFF`` kept as a last column."""
    if int(months) < 0:
        raise ValueError("months must be zero or more")
    receipts = utc_purchase_times(project_receipts(receipts))
    items = project_items(items)
    anchor, micros = anchor_date_and_micros(receipts, items)
    recent = filter_recent_months(fill_state(receipts), anchor, months, micros)
    lines = with_subcategory(fill_category(items)).drop("CATEGORY")
    return join_receipt_items(recent, lines).select(*PURCHASE_COLUMNS, "DATE_DIFF")


def recent_purchases(receipts: DataFrame, items: DataFrame, months: int) -> DataFrame:
    """Lines of the last ``months`` months, joined to their receipt headers.

    * Inner join on ``RECEIPT_ID = REWARDS_RECEIPT_ID``; repeats multiply, unmatched rows vanish.
    * Null ``STORE_STATE`` and null ``CATEGORY`` become ``'Other'``.
    * The anchor is the latest purchase date among joined receipts; a line is kept when its
      receipt's date is not null and its rounded month age is at most ``months``.
    * ``SUB_CATEGORY`` replaces ``CATEGORY``.

    Returns the fourteen columns of :data:`tillroll.schema.PURCHASE_COLUMNS`.
    """
    return purchases_with_age(receipts, items, months).drop("DATE_DIFF")
