"""Every folder-level query against its DuckDB reference SQL, on the sample tables."""

import datetime
import math

import duckdb
import pytest

from support import data_root
from tillroll.plans import folder
from tillroll.plans import reference_sql as S

CASES = {
    "recent_purchases": S.RECENT_PURCHASES_SQL,
    "store_performance": S.STORE_PERFORMANCE_SQL,
    "subcategory_contribution": S.SUBCATEGORY_CONTRIBUTION_SQL,
    "top_item_by_state": S.TOP_ITEM_BY_STATE_SQL,
    "latest_purchase_date": S.LATEST_PURCHASE_DATE_SQL,
    "purchase_age_months": S.PURCHASE_AGE_MONTHS_SQL,
    "filter_recent_months": S.FILTER_RECENT_MONTHS_SQL,
    "join_receipt_items": S.JOIN_RECEIPT_ITEMS_SQL,
    "agg_state_store_revenue": S.AGG_STATE_STORE_REVENUE_SQL,
    "agg_store_subcategory_sales": S.AGG_STORE_SUBCATEGORY_SALES_SQL,
    "agg_store_revenue": S.AGG_STORE_REVENUE_SQL,
    "agg_distinct_customers": S.AGG_DISTINCT_CUSTOMERS_SQL,
    "join_store_totals": S.JOIN_STORE_TOTALS_SQL,
    "round_price_half_even": S.ROUND_PRICE_HALF_EVEN_SQL,
    "best_store_by_state": S.BEST_STORE_BY_STATE_SQL,
    "least_store_by_state": S.LEAST_STORE_BY_STATE_SQL,
    "top_subcategories_by_store": S.TOP_SUBCATEGORIES_BY_STORE_SQL,
    "rank_items_by_state": S.TOP_ITEM_BY_STATE_SQL,
    "limit_preview": S.LIMIT_PREVIEW_SQL,
    "contribution_percent": S.CONTRIBUTION_PERCENT_SQL,
    "derive_subcategory": S.DERIVE_SUBCATEGORY_SQL,
    "project_receipts": S.PROJECT_RECEIPTS_SQL,
    "project_items": S.PROJECT_ITEMS_SQL,
    "fill_category": S.FILL_CATEGORY_SQL,
    "fill_state": S.FILL_STATE_SQL,
    "drop_rename_columns": S.DROP_RENAME_COLUMNS_SQL,
    "store_performance_by_horizon": S.STORE_PERFORMANCE_BY_HORIZON_SQL,
    "store_revenue_ranking": S.STORE_REVENUE_RANKING_SQL,
    "top_items_by_state_k": S.TOP_ITEMS_BY_STATE_K_SQL,
    "receipts_latest_version": S.RECEIPTS_LATEST_VERSION_SQL,
    "store_performance_normalized": S.STORE_PERFORMANCE_NORMALIZED_SQL,
    "receipt_audit": S.RECEIPT_AUDIT_SQL,
    "top_item_by_state_normalized": S.TOP_ITEM_BY_STATE_NORMALIZED_SQL,
    "items_bought_together": S.ITEMS_BOUGHT_TOGETHER_SQL,
    "late_receipts_by_state": S.LATE_RECEIPTS_BY_STATE_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder_path = data_root() / request.param
    if not folder_path.exists():
        pytest.skip(f"no {request.param} tables")
    path = str(folder_path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("receipts", "receipt_items"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, tables, name):
    path, con = tables
    df = getattr(folder, name)(spark, path)
    result = con.execute(CASES[name])
    assert list(df.columns) == [c[0] for c in result.description]
    assert _sorted(df.collect()) == _sorted(result.fetchall())


def test_sort_by_customer_count_is_ordered(spark, tables):
    path, con = tables
    got = [tuple(r) for r in folder.sort_by_customer_count(spark, path).collect()]
    assert got == [tuple(r) for r in con.execute(S.SORT_BY_CUSTOMER_COUNT_SQL).fetchall()]


def test_limit_preview_is_ordered(spark, tables):
    path, con = tables
    got = [tuple(r) for r in folder.limit_preview(spark, path).collect()]
    assert got == [tuple(r) for r in con.execute(S.LIMIT_PREVIEW_SQL).fetchall()]
