"""Aggregates over recent purchases.

Prices are rounded per line to whole units (half to even) before summing; null prices are
skipped and an all-null group sums to null. All sums are plain ``groupBy().agg()`` calls,
so Spark combines map-side before the shuffle and a hot store or item costs one row per map
task, not its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import whole_units


def agg_state_store_revenue(purchases: DataFrame) -> DataFrame:
    """``TOTAL_REVENUE`` = sum of rounded list prices per exact (state, store)."""
    return purchases.groupBy("STORE_STATE", "STORE_NAME").agg(
        F.sum(whole_units(F.col("ITEM_PRICE"))).alias("TOTAL_REVENUE")
    )


def agg_store_subcategory_sales(purchases: DataFrame) -> DataFrame:
    """Rounded list and discounted sales per exact (store, sub-category), across states."""
    return purchases.groupBy("STORE_NAME", "SUB_CATEGORY").agg(
        F.sum(whole_units(F.col("ITEM_PRICE"))).alias("INDIVIDUAL_ITEM_TOTAL_PRICE"),
        F.sum(whole_units(F.col("DISCOUNTED_PRICE"))).alias(
            "INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE"
        ),
    )


def agg_store_revenue(purchases: DataFrame) -> DataFrame:
    """``TOTAL_REVENUE`` = sum of rounded discounted prices per store name, across states."""
    return purchases.groupBy("STORE_NAME").agg(
        F.sum(whole_units(F.col("DISCOUNTED_PRICE"))).alias("TOTAL_REVENUE")
    )


def agg_distinct_customers(purchases: DataFrame) -> DataFrame:
    """Exact number of distinct non-null users per (state, item description).

    Spark plans the distinct count as two aggregates: first on (state, item, user), which
    spreads a hot item over all reducers, then a partial count per (state, item).
    """
    return purchases.groupBy("STORE_STATE", "RECEIPT_DESCRIPTION").agg(
        F.count_distinct("USER_ID").alias("CUSTOMER_COUNT")
    )


# Sketch size of the distinct-customer estimate: 2^12 buckets, about 1.6% standard error.
# Small groups stay in the sketch's list mode, which is exact up to hash collisions of
# 26-bit coupons, so counts of a few customers come out right.
SKETCH_LG_K = 12


def approx_distinct_customers(purchases: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per (state, item) with a mergeable HLL sketch.

    One shuffle of compact per-group sketches instead of the (state, item, user) triples the
    exact count moves. Repeats never change a sketch, nulls are skipped, and an all-null group
    estimates 0.
    """
    sketch = F.hll_sketch_agg(F.col("USER_ID"), lg_k)
    return purchases.groupBy("STORE_STATE", "RECEIPT_DESCRIPTION").agg(
        F.hll_sketch_estimate(sketch).alias("CUSTOMER_COUNT")
    )
