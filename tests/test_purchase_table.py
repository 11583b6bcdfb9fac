"""The stored purchase table against one built at once, over made-up scans."""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from support import rows
from tillroll.operators import intermediate
from tillroll.operators.prepare import join_receipt_items
from tillroll.plans import bucketed, purchase_table
from tillroll.plans.bucketed import read_bucketed, write_bucketed
from tillroll.plans.purchases import recent_purchases
from tillroll.plans.purchase_table import read_purchase_table, refresh_purchase_table
from tillroll.schema import ITEM_SCHEMA, RECEIPTS_TABLE_SCHEMA


def scan(id_, scanned, bought, store="A"):
    at = lambda text: None if text is None else datetime.datetime.fromisoformat(text)
    return (id_, "u", store, None, "WI", at(bought), 1.0, 1, at(scanned), "FINISHED")


FIRST = [scan("r1", "2021-01-05", "2021-01-04"), scan("r2", "2021-01-06", "2021-01-04"), scan("r3", "2021-02-05", "2021-02-04"),
         scan("r4", "2021-03-05", "2021-03-04"), scan("r5", "2021-03-06", None), scan("r6", "2021-03-06", "2021-03-05"), scan("r9", "2021-03-06", "2021-03-05")]
SECOND = [scan("r3", "2021-04-01", "2021-04-01"), scan("r3", "2021-04-01", None), scan("r2", "2021-04-02", "2021-01-04", "B"),
          scan("r5", "2021-04-03", "2021-04-02"), scan("r6", "2021-04-04", None), scan("r7", "2021-04-04", "2021-04-02")]
LINES = [(f"r{i}", "x", 1.0, 2.0, 2.0, None, None) for i in (1, 2, 2, 3, 4, 5, 6, 7, 8)]


@pytest.fixture()
def tables(spark):
    return spark.createDataFrame(FIRST, RECEIPTS_TABLE_SCHEMA), spark.createDataFrame(SECOND, RECEIPTS_TABLE_SCHEMA), spark.createDataFrame(LINES, ITEM_SCHEMA)


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) if "MONTH=" in d for f in names}


def test_refresh_rewrites_only_changed_months(spark, scratch, tables):
    first, second, lines = tables
    month = lambda m: datetime.date(2021, m, 1)
    assert refresh_purchase_table(first, lines, scratch + "/t") == [month(1), month(2), month(3)]
    before = files(scratch + "/t")
    assert refresh_purchase_table(second, lines, scratch + "/t") == [month(1), month(2), month(3), month(4)]
    refresh_purchase_table(first.unionByName(second), lines, scratch + "/at-once")
    got = rows(read_purchase_table(spark, scratch + "/t"))
    assert got == rows(read_purchase_table(spark, scratch + "/at-once")) and len(got) == 7
    after = files(scratch + "/t")
    assert before.keys() != after.keys()
    assert refresh_purchase_table(second, lines, scratch + "/t") == [] and files(scratch + "/t") == after
    assert refresh_purchase_table(second.where("RECEIPT_ID = 'r7'").withColumn("SCANNED_AT", second["SCANNED_AT"] + datetime.timedelta(days=9)), lines, scratch + "/t") == [month(4)]
    untouched = {f: t for f, t in after.items() if "MONTH=2021-04" not in f}
    assert untouched and untouched.items() <= files(scratch + "/t").items()


def test_only_new_purchases_are_written_twice(spark, scratch, tables, monkeypatch):
    first, second, lines = tables
    refresh_purchase_table(first, lines, scratch + "/t")
    kept = []

    def keep(df, label):
        df = intermediate.keep(df, label)
        kept.append(df.count() if "RECEIPT_DESCRIPTION" in df.columns else 0)
        return df

    monkeypatch.setattr(purchase_table, "keep", keep)
    refresh_purchase_table(second.where("RECEIPT_ID = 'r2'"), lines, scratch + "/t")
    assert sum(kept) == 2
    assert read_purchase_table(spark, scratch + "/t").where("MONTH = '2021-01-01'").count() == 3


def test_receipts_that_are_all_new_are_stored_once(spark, scratch, tables, monkeypatch):
    first, second, lines = tables
    kept = []
    monkeypatch.setattr(purchase_table, "keep", lambda df, label: kept.append(label) or intermediate.keep(df, label))
    refresh_purchase_table(first, lines, scratch + "/t")
    assert refresh_purchase_table(second.where("RECEIPT_ID = 'r7'"), lines, scratch + "/t") == [datetime.date(2021, 4, 1)]
    assert kept == ["scanned", "held-versions", "new-purchases"] * 2
    assert read_purchase_table(spark, scratch + "/t").count() == 7


def test_a_month_that_only_loses_receipts_is_written_without_them(spark, scratch, tables):
    first, second, lines = tables
    refresh_purchase_table(first, lines, scratch + "/t")
    # r6 leaves March, where r4 stays; r3 was the only one of February.
    undated = second.where("RECEIPT_ID IN ('r3', 'r6')").withColumn("RECEIPT_PURCHASE_DATE", F.lit(None).cast("timestamp"))
    assert refresh_purchase_table(undated, lines, scratch + "/t") == [datetime.date(2021, 2, 1), datetime.date(2021, 3, 1)]
    assert [r[0] for r in rows(read_purchase_table(spark, scratch + "/t").select("RECEIPT_ID"))] == ["r1", "r2", "r2", "r4"]


def test_a_stopped_refresh_is_finished_by_the_next(spark, scratch, tables):
    first, second, lines = tables
    refresh_purchase_table(first, lines, scratch + "/t")
    refresh_purchase_table(first.unionByName(second), lines, scratch + "/done")
    # As if only April had been written: r3 then lies in two months.
    april = read_purchase_table(spark, scratch + "/done").where("MONTH = '2021-04-01'")
    april.write.mode("append").partitionBy("MONTH").parquet(scratch + "/t")
    refresh_purchase_table(second, lines, scratch + "/t")
    assert rows(read_purchase_table(spark, scratch + "/t")) == rows(read_purchase_table(spark, scratch + "/done"))


def test_stored_by_receipt_the_join_moves_no_row(spark, edge):
    receipts, items = edge
    name = f"edge_{uuid.uuid4().hex}"
    write_bucketed(receipts, items, name, 3)
    stored = read_bucketed(spark, name)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_receipt_items(*stored)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert rows(joined) == rows(join_receipt_items(receipts, items))
        assert rows(recent_purchases(*stored, 1)) == rows(recent_purchases(receipts, items, 1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_larger_tables_get_more_buckets(spark):
    assert [bucketed.buckets_for(spark.range(n)) for n in (0, 8_000_000, 8_000_001)] == [8, 8, 9]
