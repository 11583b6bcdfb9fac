"""Physical plans: native expressions only, no global windows, pruned and pushed-down scans."""

import pytest

from support import data_root
from tillroll.plans import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def path():
    return str(data_root() / "sf0.001")


@pytest.mark.parametrize("name", ["store_performance", "subcategory_contribution", "top_item_by_state",
                                  "store_performance_by_horizon", "top_items_by_state_k"])
def test_no_python_and_no_single_partition_window(spark, path, name):
    df = getattr(folder, name)(spark, path)
    text = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    windows = [line for line in explained.splitlines() if "Window" in line and "windowspecdefinition(" in line]
    assert all("windowspecdefinition(specifiedwindowframe" not in w for w in windows)


def test_top_k_limits_rows_before_the_shuffle(spark, path):
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = folder.top_items_by_state_k(spark, path)._jdf.queryExecution().explainString(formatted)
    assert "WindowGroupLimit" in explained and "Partial" in explained


def test_scans_read_only_needed_columns(spark, path):
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = folder.top_item_by_state(spark, path)._jdf.queryExecution().explainString(formatted)
    schemas = [line for line in explained.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for schema in schemas:
        assert "RECEIPT_TOTAL" not in schema and "BRAND" not in schema and "QUANTITY" not in schema
    assert "PushedFilters: [IsNotNull(RECEIPT_ID)]" in explained or "IsNotNull(RECEIPT_ID)" in explained


def test_report3_has_no_global_sort(spark, path):
    assert "rangepartitioning" not in _plan(folder.top_item_by_state(spark, path))


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_window_bound_reaches_the_receipt_scan(spark, path):
    explained = _formatted(folder.recent_purchases(spark, path))
    pushed = [line for line in explained.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(RECEIPT_PURCHASE_DATE" in line for line in pushed)


@pytest.mark.parametrize("name", ["recent_purchases", "store_performance_by_horizon", "top_item_by_state"])
def test_one_join_and_no_window_over_raw_rows(spark, path, name):
    plan = _plan(getattr(folder, name)(spark, path))
    joins = plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin")
    assert joins == 1
    assert "Window" not in plan


def test_line_ids_filter_of_the_anchor_probe_is_pushed(spark, path):
    from pyspark.sql import functions as F

    items = folder.items_table(spark, path)
    explained = _formatted(items.where(F.col("REWARDS_RECEIPT_ID").isin(["a", "b"])).select("REWARDS_RECEIPT_ID"))
    assert "In(REWARDS_RECEIPT_ID" in explained or "EqualTo(REWARDS_RECEIPT_ID" in explained
