"""Every report and building block as a function of ``(spark, folder)``.

``folder`` holds the receipt tables as Parquet files: ``receipts.parquet``,
``receipt_items.parquet`` and ``upload_lines.parquet``. Each function reads what it needs,
over the whole tables, and returns one lazy DataFrame. Months default to 20.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import subcategory, whole_units
from tillroll.operators import aggregates as A
from tillroll.operators import cleaning as C
from tillroll.operators import prepare as P
from tillroll.plans import claims as D
from tillroll.plans import customers as B
from tillroll.plans import history as Y
from tillroll.plans import items as I
from tillroll.plans import reports as R
from tillroll.plans import stores as N
from tillroll.plans.purchases import purchases_with_age
from tillroll.plans.purchases import recent_purchases as _recent_purchases
from tillroll.schema import (
    ITEMS_TABLE_SCHEMA,
    OTHER,
    RECEIPT_COLUMNS,
    RECEIPTS_TABLE_SCHEMA,
    UPLOAD_LINES_SCHEMA,
)
from tillroll.sources import uploads as U

MONTHS = 20


def receipts_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RECEIPTS_TABLE_SCHEMA).parquet(os.path.join(folder, "receipts.parquet"))


def items_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ITEMS_TABLE_SCHEMA).parquet(os.path.join(folder, "receipt_items.parquet"))


def upload_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(UPLOAD_LINES_SCHEMA).parquet(os.path.join(folder, "upload_lines.parquet"))


def _purchases(spark, folder, months=MONTHS):
    return _recent_purchases(receipts_table(spark, folder), items_table(spark, folder), months)


# Reports -------------------------------------------------------------------------------


def recent_purchases(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return _purchases(spark, folder, months)


def store_performance(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.store_performance(_purchases(spark, folder, months))


def subcategory_contribution(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.subcategory_contribution(_purchases(spark, folder, months))


def top_item_by_state(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.top_item_by_state(_purchases(spark, folder, months))


def store_performance_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return R.store_performance_by_horizon(receipts_table(spark, folder), items_table(spark, folder))


def store_revenue_ranking(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.store_revenue_ranking(A.agg_state_store_revenue(_purchases(spark, folder, months)))


def top_items_by_state_k(spark: SparkSession, folder: str, months: int = MONTHS, k: int = 5) -> DataFrame:
    return R.top_items_by_state_k(A.agg_distinct_customers(_purchases(spark, folder, months)), k)


def approx_distinct_customers(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return A.approx_distinct_customers(_purchases(spark, folder, months))


def approx_top_item_by_state(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.approx_top_item_by_state(_purchases(spark, folder, months))


# Sources -------------------------------------------------------------------------------


def scan_receipts_typed(spark: SparkSession, folder: str) -> DataFrame:
    return U.scan_receipts_typed(upload_lines_table(spark, folder))


def scan_items_typed(spark: SparkSession, folder: str) -> DataFrame:
    return U.scan_items_typed(upload_lines_table(spark, folder))


# Preparation steps ---------------------------------------------------------------------


def project_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return P.project_receipts(receipts_table(spark, folder))


def project_items(spark: SparkSession, folder: str) -> DataFrame:
    return P.project_items(items_table(spark, folder))


def fill_category(spark: SparkSession, folder: str) -> DataFrame:
    items = items_table(spark, folder)
    return P.fill_category(items.select(
        "REWARDS_RECEIPT_ID", "ITEM_INDEX", "RECEIPT_DESCRIPTION", "QUANTITY", "ITEM_PRICE",
        "DISCOUNTED_PRICE", "BRAND", "CATEGORY",
    ))


def fill_state(spark: SparkSession, folder: str) -> DataFrame:
    return P.fill_state(P.project_receipts(receipts_table(spark, folder)))


def derive_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    items = items_table(spark, folder)
    return items.select(
        "REWARDS_RECEIPT_ID",
        "ITEM_INDEX",
        "CATEGORY",
        subcategory(F.coalesce(F.col("CATEGORY"), F.lit(OTHER))).alias("SUB_CATEGORY"),
    )


def round_price_half_even(spark: SparkSession, folder: str) -> DataFrame:
    items = items_table(spark, folder)
    return items.select(
        "REWARDS_RECEIPT_ID",
        "ITEM_INDEX",
        "ITEM_PRICE",
        whole_units(F.col("ITEM_PRICE")).alias("ITEM_PRICE_ROUNDED"),
        "DISCOUNTED_PRICE",
        whole_units(F.col("DISCOUNTED_PRICE")).alias("DISCOUNTED_PRICE_ROUNDED"),
    )


def latest_purchase_date(spark: SparkSession, folder: str) -> DataFrame:
    receipts = P.project_receipts(receipts_table(spark, folder))
    return P.latest_purchase_date(receipts, P.project_items(items_table(spark, folder)))


def purchase_age_months(spark: SparkSession, folder: str) -> DataFrame:
    receipts = P.project_receipts(receipts_table(spark, folder))
    anchor = P.anchor_date(receipts, P.project_items(items_table(spark, folder)))
    return P.with_purchase_age(receipts, anchor).select(
        "RECEIPT_ID", "RECEIPT_PURCHASE_DATE", "MAX_DATE", "DATE_DIFF"
    )


def filter_recent_months(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    receipts = P.project_receipts(receipts_table(spark, folder))
    anchor = P.anchor_date(receipts, P.project_items(items_table(spark, folder)))
    return P.filter_recent_months(receipts, anchor, months).select(*RECEIPT_COLUMNS, "DATE_DIFF")


def join_receipt_items(spark: SparkSession, folder: str) -> DataFrame:
    receipts = P.project_receipts(receipts_table(spark, folder))
    return P.join_receipt_items(receipts, P.project_items(items_table(spark, folder)))


# Aggregates and rankings ---------------------------------------------------------------


def agg_state_store_revenue(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return A.agg_state_store_revenue(_purchases(spark, folder, months))


def agg_store_subcategory_sales(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return A.agg_store_subcategory_sales(_purchases(spark, folder, months))


def agg_store_revenue(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return A.agg_store_revenue(_purchases(spark, folder, months))


def agg_distinct_customers(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return A.agg_distinct_customers(_purchases(spark, folder, months))


def drop_rename_columns(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.rename_best_store(A.agg_state_store_revenue(_purchases(spark, folder, months)))


def best_store_by_state(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.best_store_by_state(A.agg_state_store_revenue(_purchases(spark, folder, months)))


def least_store_by_state(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.least_store_by_state(A.agg_state_store_revenue(_purchases(spark, folder, months)))


def top_subcategories_by_store(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.top_subcategories_by_store(A.agg_store_subcategory_sales(_purchases(spark, folder, months)))


def join_store_totals(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    named = _purchases(spark, folder, months).where(F.col("STORE_NAME").isNotNull())
    return R.top_subcategories_with_totals(A.agg_store_subcategory_sales(named))


def contribution_percent(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.contribution_percent(_purchases(spark, folder, months))


def rank_items_by_state(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.rank_items_by_state(A.agg_distinct_customers(_purchases(spark, folder, months)))


def sort_by_customer_count(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.sort_by_customer_count(A.agg_distinct_customers(_purchases(spark, folder, months)))


def limit_preview(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return R.limit_preview(A.agg_distinct_customers(_purchases(spark, folder, months)))


# Cleaning -------------------------------------------------------------------------------


def receipts_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return C.latest_receipt_versions(receipts_table(spark, folder))


def store_performance_normalized(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    needed = [*RECEIPT_COLUMNS, "SCANNED_AT", "RECEIPT_STATUS"]
    receipts = C.normalize_store_names(C.latest_receipt_versions(receipts_table(spark, folder).select(*needed)))
    return R.store_performance(_recent_purchases(receipts, items_table(spark, folder), months))


def late_receipts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_receipts_by_state(receipts_table(spark, folder))


# Stores and customers over time -----------------------------------------------------------


def store_monthly_revenue(spark: SparkSession, folder: str, months: int = 31) -> DataFrame:
    return Y.store_monthly_revenue(_purchases(spark, folder, months))


def customer_retention(spark: SparkSession, folder: str, months: int = 31) -> DataFrame:
    return Y.customer_retention(_purchases(spark, folder, months))


def receipt_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Y.receipt_audit(receipts_table(spark, folder), items_table(spark, folder))


def item_price_changes(spark: SparkSession, folder: str, months: int = 31) -> DataFrame:
    return Y.item_price_changes(_purchases(spark, folder, months))


def item_price_quantiles(spark: SparkSession, folder: str, months: int = 31) -> DataFrame:
    return Y.item_price_quantiles(Y.price_sketches(_purchases(spark, folder, months)))


def forecast_subcategory_sales(spark: SparkSession, folder: str, months: int = 31) -> DataFrame:
    return Y.forecast_subcategory_sales(_purchases(spark, folder, months))


def predict_customer_return(spark: SparkSession, folder: str, months: int = 31) -> DataFrame:
    return B.predict_customer_return(_purchases(spark, folder, months))


def purchase_sequences(spark: SparkSession, folder: str, months: int = 31) -> DataFrame:
    return B.purchase_sequences(_purchases(spark, folder, months))


def brand_switching(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    return B.brand_switching(purchases_with_age(receipts_table(spark, folder), items_table(spark, folder), months))


def store_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return N.store_name_clusters(receipts_table(spark, folder))


def duplicate_receipt_claims(spark: SparkSession, folder: str) -> DataFrame:
    return D.duplicate_receipt_claims(receipts_table(spark, folder), items_table(spark, folder))


# Items ------------------------------------------------------------------------------------


def top_item_by_state_normalized(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return I.top_item_by_folded_name(_purchases(spark, folder, months))


def items_bought_together(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return I.items_bought_together(_purchases(spark, folder, months))


def recommend_items(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    return I.recommend_items(_purchases(spark, folder, months))


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    return I.predict_missing_category(items_table(spark, folder))
