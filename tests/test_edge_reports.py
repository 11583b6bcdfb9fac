"""Golden results on the edge tables, derived by hand from the report rules.

The anchor is 2021-06-30 00:00:00. r10 is the newest receipt but has no lines, so it must
not move the anchor; r03/r04 sit one second either side of the 1.5-month cut at N = 1.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from support import rows
from tillroll.functions import percent_of
from tillroll.operators import aggregates as A
from tillroll.operators import prepare as P
from tillroll.plans import reports as R
from tillroll.plans.purchases import recent_purchases
from tillroll.schema import PURCHASE_COLUMNS


def test_anchor_ignores_receipts_without_lines(edge):
    receipts, items = edge
    (anchor,) = P.latest_purchase_date(receipts, items).collect()
    assert anchor.MAX_DATE == datetime(2021, 6, 30, 0, 0, 0)


@pytest.mark.parametrize("months, expected", [(0, 11), (1, 16), (2, 17)])
def test_recent_purchases_row_counts(edge, months, expected):
    assert recent_purchases(*edge, months).count() == expected


def test_recent_purchases_columns(edge):
    assert tuple(recent_purchases(*edge, 1).columns) == PURCHASE_COLUMNS


def test_store_performance(edge):
    best, least = R.split_store_performance(R.store_performance(recent_purchases(*edge, 1)))
    assert rows(best) == sorted(
        [("IL", None, 8.0), ("Other", "Dogwood", 0.0), ("TX", "Elm", 4.0), ("WI", "Alder", 101.0)], key=repr
    )
    assert rows(least) == sorted(
        [("IL", "Cedar", None), ("Other", "Dogwood", 0.0), ("TX", "Elm", 4.0), ("WI", "Birch", 2.0)], key=repr
    )


def test_subcategory_contribution(edge):
    got = rows(R.subcategory_contribution(recent_purchases(*edge, 1)))
    expected = [
        ("Alder", "Canned", 30.0, 51.0, 37),
        ("Alder", "Home", 12.0, 51.0, 23),
        ("Alder", "Drinks", 8.0, 51.0, 15),
        ("Alder", "Dairy", 6.0, 51.0, 11),
        ("Alder", "Other", 5.0, 51.0, 9),
        ("Birch", "", 2.0, 2.0, 100),
        ("Cedar", "Dairy", None, None, None),
        ("Dogwood", "Other", 0.0, 0.0, None),
        ("Elm", "Grains", 5.0, 3.0, 133),
        ("Elm", "Coupons", -1.0, 3.0, -34),
        ("Fir", "Spices", 4.0, 4.0, 100),
    ]
    assert got == sorted(expected, key=repr)


def test_window_total_equals_join_of_store_totals(edge):
    purchases = recent_purchases(*edge, 1)
    top = R.top_subcategories_by_store(A.agg_store_subcategory_sales(purchases))
    joined = R.join_store_totals(top, A.agg_store_revenue(purchases)).select(
        "STORE_NAME", "SUB_CATEGORY", "INDIVIDUAL_ITEM_TOTAL_PRICE", "TOTAL_REVENUE",
        percent_of(F.col("INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE"), F.col("TOTAL_REVENUE")).alias("P"),
    )
    assert rows(joined) == rows(R.subcategory_contribution(purchases))


def test_top_item_by_state(edge):
    got = rows(R.top_item_by_state(recent_purchases(*edge, 1)))
    expected = [("IL", None, 2), ("Other", "bag", 0), ("TX", "coupon", 1), ("WI", "milk", 3)]
    assert got == sorted(expected, key=repr)


def test_repeated_receipt_multiplies_lines(spark, edge):
    receipts, items = edge
    doubled = receipts.unionByName(receipts.where(F.col("RECEIPT_ID") == "r09"))
    purchases = recent_purchases(doubled, items, 1)
    assert purchases.where(F.col("RECEIPT_ID") == "r09").count() == 4
    counts = {r.RECEIPT_DESCRIPTION: r.CUSTOMER_COUNT for r in A.agg_distinct_customers(purchases).collect()
              if r.STORE_STATE == "TX"}
    assert counts["salt"] == 1


def test_state_with_one_store_is_best_and_least(edge):
    perf = R.store_performance(recent_purchases(*edge, 1)).where(F.col("STORE_STATE") == "Other")
    assert sorted(r.KIND for r in perf.collect()) == ["best", "least"]
    assert {r.STORE_NAME for r in perf.collect()} == {"Dogwood"}


@pytest.mark.parametrize("probe_size", [1, 2, 1024])
def test_anchor_probe_and_fallback_agree(spark, edge, probe_size):
    receipts, items = edge
    # With a probe of one receipt only r10, which has no lines, is probed: the full
    # semi-join decides. Larger probes find r01.
    anchor = P.anchor_date(receipts, items, probe_size)
    (row,) = spark.range(1).select(anchor.alias("a")).collect()
    assert row.a == datetime(2021, 6, 30, 0, 0, 0)
