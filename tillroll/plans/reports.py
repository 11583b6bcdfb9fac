"""The three reports and their building blocks.

Rankings resolve ties deterministically: by the measure, then by the group's name ascending
with nulls last. Any tied row would be a correct answer; a fixed choice keeps results repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import percent_of, whole_units
from tillroll.operators.aggregates import (
    agg_distinct_customers,
    agg_state_store_revenue,
    agg_store_subcategory_sales,
    approx_distinct_customers,
)
from tillroll.operators.ranking import asc, desc, first_per_group, preview, top_k_per_group
from tillroll.plans.purchases import purchases_with_age
from tillroll.schema import SHARE_COLUMN

# Orders used by the rankings; null revenue always ranks lowest.
BEST_STORE_ORDER = (desc("TOTAL_REVENUE"), asc("STORE_NAME"))
LEAST_STORE_ORDER = (asc("TOTAL_REVENUE", nulls_first=True), asc("STORE_NAME"))
SUBCATEGORY_ORDER = (desc("INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE"), asc("SUB_CATEGORY"))
ITEM_ORDER = (desc("CUSTOMER_COUNT"), asc("RECEIPT_DESCRIPTION"))
PREVIEW_ORDER = (desc("CUSTOMER_COUNT"), asc("STORE_STATE"), asc("RECEIPT_DESCRIPTION"))


# Store performance ---------------------------------------------------------------------


def best_store_by_state(state_store_revenue: DataFrame) -> DataFrame:
    """Highest-revenue store per state: ``STORE_STATE, BEST_SELLING_STORE, TOTAL_REVENUE``."""
    best = first_per_group(
        state_store_revenue, ["STORE_STATE"], BEST_STORE_ORDER, ["STORE_NAME", "TOTAL_REVENUE"]
    )
    return best.withColumnRenamed("STORE_NAME", "BEST_SELLING_STORE")


def least_store_by_state(state_store_revenue: DataFrame) -> DataFrame:
    """Lowest-revenue store per state; a store with no prices (null revenue) is lowest."""
    least = first_per_group(
        state_store_revenue, ["STORE_STATE"], LEAST_STORE_ORDER, ["STORE_NAME", "TOTAL_REVENUE"]
    )
    return least.withColumnRenamed("STORE_NAME", "LEAST_SELLING_STORE")


def rename_best_store(state_store_revenue: DataFrame) -> DataFrame:
    """The state-store aggregate under its report column names, helper columns dropped."""
    return state_store_revenue.select(
        "STORE_STATE", F.col("STORE_NAME").alias("BEST_SELLING_STORE"), "TOTAL_REVENUE"
    )


def _order_fields(order: Sequence) -> list:
    return [f for i, o in enumerate(order) for f in o.key_fields(i)]


def _best_and_least(revenue: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Best and least store per ``keys`` group in one aggregate, stacked with ``KIND``."""
    carry = [F.col("STORE_NAME").alias("name"), F.col("TOTAL_REVENUE").alias("revenue")]
    ranked = revenue.groupBy(*keys).agg(
        F.min(F.struct(*_order_fields(BEST_STORE_ORDER), *carry)).alias("best"),
        F.min(F.struct(*_order_fields(LEAST_STORE_ORDER), *carry)).alias("least"),
    )

    def tagged(kind: str):
        return F.struct(
            F.lit(kind).alias("KIND"),
            F.col(f"{kind}.name").alias("STORE_NAME"),
            F.col(f"{kind}.revenue").alias("TOTAL_REVENUE"),
        )

    both = ranked.select(*keys, F.explode(F.array(tagged("best"), tagged("least"))).alias("r"))
    return both.select(*keys, "r.KIND", "r.STORE_NAME", "r.TOTAL_REVENUE")


def store_performance_from_revenue(state_store_revenue: DataFrame) -> DataFrame:
    """Best and least store per state from the state-store aggregate, stacked with ``KIND``.

    Both picks come from one aggregate over a struct sort key: no window, and no group is
    ever collected into one task.
    """
    return _best_and_least(state_store_revenue, ["STORE_STATE"])


def store_performance(purchases: DataFrame) -> DataFrame:
    """Report 1: ``STORE_STATE, KIND ('best'|'least'), STORE_NAME, TOTAL_REVENUE``.

    Revenue is the sum of rounded list prices per exact (state, store); a null store is a
    group and can win.
    """
    return store_performance_from_revenue(agg_state_store_revenue(purchases))


def split_store_performance(performance: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stacked report as the two files it is written to: best rows and least rows."""
    best = performance.where(F.col("KIND") == "best").select(
        "STORE_STATE", F.col("STORE_NAME").alias("BEST_SELLING_STORE"), "TOTAL_REVENUE"
    )
    least = performance.where(F.col("KIND") == "least").select(
        "STORE_STATE", F.col("STORE_NAME").alias("LEAST_SELLING_STORE"), "TOTAL_REVENUE"
    )
    return best, least


def store_revenue_ranking(state_store_revenue: DataFrame) -> DataFrame:
    """Every store with its competition rank in its state and the state's store count.

    Null revenue ranks below every number and ties with other nulls. The window holds one
    row per store of a state, already aggregated.
    """
    by_state = Window.partitionBy("STORE_STATE")
    ordered = by_state.orderBy(F.col("TOTAL_REVENUE").desc_nulls_last())
    return state_store_revenue.select(
        "STORE_STATE",
        "STORE_NAME",
        "TOTAL_REVENUE",
        F.rank().over(ordered).cast("bigint").alias("RANK_IN_STATE"),
        F.count(F.lit(1)).over(by_state).alias("STORES_IN_STATE"),
    )


def store_performance_by_horizon(
    receipts: DataFrame, items: DataFrame, horizons: Sequence[int] = (7, 10, 20, 31)
) -> DataFrame:
    """Report 1 for several month horizons in one pass, tagged ``MONTHS``.

    The widest horizon's purchases are read once and summed by store and rounded age; only these
    sums are copied to every horizon they fall in.
    """
    horizons = sorted({int(h) for h in horizons})
    aged = purchases_with_age(receipts, items, max(horizons))
    in_horizon = F.filter(F.array(*[F.lit(h) for h in horizons]), lambda h: F.col("DATE_DIFF") <= h)
    by_age = aged.groupBy("STORE_STATE", "STORE_NAME", "DATE_DIFF").agg(
        F.sum(whole_units(F.col("ITEM_PRICE"))).alias("REVENUE")
    )
    fan = by_age.withColumn("MONTHS", F.explode(in_horizon))
    revenue = fan.groupBy("MONTHS", "STORE_STATE", "STORE_NAME").agg(F.sum("REVENUE").alias("TOTAL_REVENUE"))
    both = _best_and_least(revenue, ["MONTHS", "STORE_STATE"])
    return both.select(F.col("MONTHS").cast("int").alias("MONTHS"), "STORE_STATE", "KIND",
                       "STORE_NAME", "TOTAL_REVENUE")


# Sub-category contribution -------------------------------------------------------------


def top_subcategories_by_store(store_subcategory_sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sub-categories with the largest discounted sales per store (null lowest)."""
    return top_k_per_group(store_subcategory_sales, ["STORE_NAME"], SUBCATEGORY_ORDER, k)


def join_store_totals(top_subcategories: DataFrame, store_revenue: DataFrame) -> DataFrame:
    """Attach each store's discounted total; the null store drops out of the equi-join."""
    return top_subcategories.join(store_revenue, "STORE_NAME", "inner").select(
        "STORE_NAME",
        "SUB_CATEGORY",
        "INDIVIDUAL_ITEM_TOTAL_PRICE",
        "INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE",
        "TOTAL_REVENUE",
    )


def contribution_percent(purchases: DataFrame) -> DataFrame:
    """Share of every (store, sub-category) in its store's discounted total, floored.

    ``STORE_NAME, SUB_CATEGORY, PART, TOTAL, REVENUE_CONTRIBUTION_BY_PCT``; stores with a null
    name are left out.
    """
    sales = agg_store_subcategory_sales(purchases.where(F.col("STORE_NAME").isNotNull()))
    part = F.col("INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE")
    total = F.sum(part).over(Window.partitionBy("STORE_NAME"))
    return sales.select(
        "STORE_NAME", "SUB_CATEGORY", part.alias("PART"), total.alias("TOTAL")
    ).withColumn(SHARE_COLUMN, percent_of(F.col("PART"), F.col("TOTAL")))


def top_subcategories_with_totals(store_subcategory_sales: DataFrame, k: int = 5) -> DataFrame:
    """Each store's top ``k`` sub-categories with the store's discounted total.

    The store total is a window sum over the already-aggregated rows of the store, taken in
    the same window as the ranking, so no second aggregate or join is needed.
    """
    w = Window.partitionBy("STORE_NAME")
    ranked = store_subcategory_sales.select(
        "*",
        F.sum("INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE").over(w).alias("TOTAL_REVENUE"),
        F.row_number().over(w.orderBy(*[o.window_column() for o in SUBCATEGORY_ORDER])).alias("__rank"),
    )
    return ranked.where(F.col("__rank") <= F.lit(int(k))).select(
        "STORE_NAME",
        "SUB_CATEGORY",
        "INDIVIDUAL_ITEM_TOTAL_PRICE",
        "INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE",
        "TOTAL_REVENUE",
    )


def contribution_from_sales(store_subcategory_sales: DataFrame, k: int = 5) -> DataFrame:
    """Report 2 from the (store, sub-category) sales aggregate of named stores."""
    share = percent_of(F.col("INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE"), F.col("TOTAL_REVENUE"))
    return top_subcategories_with_totals(store_subcategory_sales, k).select(
        "STORE_NAME",
        "SUB_CATEGORY",
        "INDIVIDUAL_ITEM_TOTAL_PRICE",
        "TOTAL_REVENUE",
        share.alias(SHARE_COLUMN),
    )


def subcategory_contribution(purchases: DataFrame, k: int = 5) -> DataFrame:
    """Report 2: each store's top ``k`` sub-categories by discounted sales and their share.

    ``STORE_NAME, SUB_CATEGORY, INDIVIDUAL_ITEM_TOTAL_PRICE`` (list-price sales),
    ``TOTAL_REVENUE`` (the store's discounted total over all its sub-categories) and
    ``REVENUE_CONTRIBUTION_BY_PCT = floor(discounted * 100 / total)``.

    Purchases are aggregated and shuffled once. The null store is filtered out before the
    aggregate, as an equi-join on the store name would drop it.
    """
    named = purchases.where(F.col("STORE_NAME").isNotNull())
    return contribution_from_sales(agg_store_subcategory_sales(named), k)


# Top item ------------------------------------------------------------------------------


def rank_items_by_state(customer_counts: DataFrame) -> DataFrame:
    """The item with the most distinct customers per state; a null description can win."""
    return first_per_group(
        customer_counts, ["STORE_STATE"], ITEM_ORDER, ["RECEIPT_DESCRIPTION", "CUSTOMER_COUNT"]
    )


def top_items_by_state_k(customer_counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the most distinct customers per state, never more than ``k``."""
    return top_k_per_group(customer_counts, ["STORE_STATE"], ITEM_ORDER, k).select(
        "STORE_STATE", "RECEIPT_DESCRIPTION", "CUSTOMER_COUNT"
    )


def top_item_by_state(purchases: DataFrame) -> DataFrame:
    """Report 3: ``STORE_STATE, RECEIPT_DESCRIPTION, CUSTOMER_COUNT`` of each state's top item."""
    return rank_items_by_state(agg_distinct_customers(purchases))


def approx_top_item_by_state(purchases: DataFrame) -> DataFrame:
    """Report 3 on estimated distinct customers, for inputs too large for exact counts."""
    return rank_items_by_state(approx_distinct_customers(purchases))


def sort_by_customer_count(customer_counts: DataFrame) -> DataFrame:
    """All state-item counts, most customers first (then state, then item, nulls last)."""
    return customer_counts.orderBy(*[o.window_column() for o in PREVIEW_ORDER])


def limit_preview(customer_counts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`sort_by_customer_count`."""
    return preview(customer_counts, PREVIEW_ORDER, n)


# Arrival delays ------------------------------------------------------------------------

# Days after purchase from which a receipt counts as late.
LATE_AFTER_DAYS = 30


def late_receipts_by_state(receipts: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """How late receipts arrive, per state: the input for sizing live-report join state.

    Over receipt rows with a purchase date: ``RECEIPTS`` rows, ``LATE_RECEIPTS`` scanned more
    than ``late_after_days`` days after purchase, ``LATE_SHARE`` their share, and
    ``MAX_DELAY_DAYS`` the longest delay. A null state counts as ``'Other'``.
    """
    delay = (F.unix_micros("SCANNED_AT") - F.unix_micros("RECEIPT_PURCHASE_DATE")) / F.lit(86_400_000_000)
    dated = receipts.where(F.col("RECEIPT_PURCHASE_DATE").isNotNull()).select(
        F.coalesce(F.col("STORE_STATE"), F.lit("Other")).alias("STORE_STATE"), delay.alias("DELAY_DAYS")
    )
    counts = dated.groupBy("STORE_STATE").agg(
        F.count(F.lit(1)).alias("RECEIPTS"),
        F.count(F.when(F.col("DELAY_DAYS") > F.lit(late_after_days), 1)).alias("LATE_RECEIPTS"),
        F.max("DELAY_DAYS").alias("MAX_DELAY_DAYS"),
    )
    return counts.select(
        "STORE_STATE",
        "RECEIPTS",
        "LATE_RECEIPTS",
        (F.col("LATE_RECEIPTS") / F.col("RECEIPTS")).alias("LATE_SHARE"),
        "MAX_DELAY_DAYS",
    )
