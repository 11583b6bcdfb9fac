"""Properties that hold for any input: partitioning, horizons, empty inputs."""

from pyspark.sql import functions as F

from support import data_root, rows
from tillroll.plans import folder
from tillroll.plans import reports as R
from tillroll.plans.purchases import recent_purchases


def test_results_do_not_depend_on_partitioning(spark):
    path = str(data_root() / "sf0.001")
    receipts, items = folder.receipts_table(spark, path), folder.items_table(spark, path)
    one = recent_purchases(receipts.coalesce(1), items.coalesce(1), 20)
    many = recent_purchases(receipts.repartition(7), items.repartition(5), 20)
    for report in (R.store_performance, R.subcategory_contribution, R.top_item_by_state):
        assert rows(report(one)) == rows(report(many))


def test_raising_months_never_removes_rows(spark):
    path = str(data_root() / "sf0.001")
    receipts, items = folder.receipts_table(spark, path), folder.items_table(spark, path)
    previous = None
    for months in (0, 3, 12, 30):
        ids = {r.RECEIPT_ID for r in recent_purchases(receipts, items, months).select("RECEIPT_ID").collect()}
        if previous is not None:
            assert previous <= ids
        previous = ids


def test_empty_inputs_give_empty_reports(spark, edge):
    receipts, items = edge
    empty = recent_purchases(receipts.where(F.lit(False)), items, 20)
    assert empty.count() == 0
    assert R.store_performance(empty).count() == 0
    assert R.subcategory_contribution(empty).count() == 0
    assert R.top_item_by_state(empty).count() == 0


def test_horizons_nest(spark):
    path = str(data_root() / "sf0.001")
    horizon = folder.store_performance_by_horizon(spark, path)
    states = {m: {r.STORE_STATE for r in horizon.where(F.col("MONTHS") == m).collect()} for m in (7, 10, 20, 31)}
    assert states[7] <= states[10] <= states[20] <= states[31]
