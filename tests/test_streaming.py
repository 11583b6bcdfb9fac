"""Streaming ingestion and live reports end where the batch queries are, across restarts."""

import os
import re

import pytest
from pyspark.sql import functions as F

from support import rows
from tillroll.operators.prepare import fill_state, join_receipt_items
from tillroll.plans import reports as R
from tillroll.plans.purchases import recent_purchases
from tillroll.schema import ITEM_SCHEMA, PURCHASE_COLUMNS, PURCHASE_SCHEMA, RECEIPT_SCHEMA
from tillroll.sources.uploads import scan_receipts_typed
from tillroll.streaming import ingest, live


def _run(start):
    query = start()
    query.awaitTermination()


def test_upload_ingest_counts_each_file_once(spark, scratch):
    source = scratch + "/incoming"
    os.makedirs(source)
    lines = []
    for n in range(3):
        name = f"{source}/receipts_{n:04d}.csv"
        text = ["RECEIPT_ID,STORE_NAME,RECEIPT_PURCHASE_DATE,RECEIPT_TOTAL", f"r{n}a,S{n},2021-06-30 10:00:00,1.5\r",
                f'r{n}b,"A ""B""",2021-06-29T10:00:00Z,$2']
        with open(name, "w", newline="") as handle:
            handle.write("\n".join(text) + "\n")
        lines += [(f"/x/receipts_{n:04d}.csv", i, t) for i, t in enumerate(text)]
    def start():
        return ingest.start_upload_ingest(
            spark, source, scratch + "/table", scratch + "/ckpt", "receipts", available_now=True)

    _run(start)
    _run(start)
    got = ingest.read_ingested(spark, scratch + "/table", "receipts")
    expected = scan_receipts_typed(spark.createDataFrame(lines, "file_name string, line_no long, text string"))
    assert rows(got) == rows(expected)
    assert got.count() == 6


def _write(df, path):
    df.coalesce(1).write.parquet(path)


REPORTS = {"recent_purchases": lambda purchases: purchases, "store_performance": R.store_performance,
           "subcategory_contribution": R.subcategory_contribution, "top_item_by_state": R.top_item_by_state}


@pytest.mark.parametrize("report", REPORTS)
@pytest.mark.parametrize("months, merge_every", [(0, 20), (1, 1), (1, 20), (2, 2)])
def test_live_reports_equal_batch_with_late_lines(spark, scratch, edge, report, months, merge_every):
    receipts, items = edge
    r_in, i_in = scratch + "/r", scratch + "/i"
    work = scratch + "/live"

    def run():
        _run(lambda: live.start_live_report(
            spark, r_in + "/*", i_in + "/*", RECEIPT_SCHEMA, ITEM_SCHEMA, work, report=report,
            months=months, available_now=True, merge_every=merge_every))

    # Lines of some receipts arrive before them, others long after; the first batch pairs
    # nothing. The stream stops before the last files arrive and goes on from there.
    _write(items.where(F.col("REWARDS_RECEIPT_ID").isin("r08", "r09", "r99")), i_in + "/c0")
    _write(receipts.where(F.col("RECEIPT_ID") == "r99"), r_in + "/c0")
    _write(receipts.where(~F.col("RECEIPT_ID").isin("r01", "r02", "r99")), r_in + "/c1")
    _write(items.where(~F.col("REWARDS_RECEIPT_ID").isin("r08", "r09", "r99", "r01")), i_in + "/c1")
    run()
    _write(receipts.where(F.col("RECEIPT_ID").isin("r01", "r02")), r_in + "/c2")
    _write(items.where(F.col("REWARDS_RECEIPT_ID") == "r01"), i_in + "/c2")
    run()
    run()
    expected = rows(REPORTS[report](recent_purchases(receipts, items, months)))
    if report == "recent_purchases":
        assert rows(live.read_live_purchases(spark, work, months)) == expected
        if merge_every == 1:
            merged = live.read_progress(spark, work).merged
            assert rows(spark.read.parquet(live.merged_folder(work, "pairs", merged))) == expected
    else:
        assert rows(live.read_live_report(spark, work)) == expected
        assert not os.path.exists(work + "/pairs")


@pytest.mark.parametrize("report", ["store_performance", "top_item_by_state"])
def test_pairs_are_found_across_merges_without_state(spark, scratch, edge, monkeypatch, report):
    monkeypatch.setattr(live, "MERGE_EVERY", 2)
    monkeypatch.setattr(live, "KEEP_REPLACED", 0)
    receipts, items = edge
    part = lambda df, key, n: df.where(F.abs(F.hash(key)) % 5 == n)
    for n in range(5):
        _write(part(receipts, "RECEIPT_ID", n), f"{scratch}/r/c{n}")
        _write(part(items, "REWARDS_RECEIPT_ID", (n + 3) % 5), f"{scratch}/i/c{n}")
    for _ in range(2):
        _run(lambda: live.start_live_report(
            spark, scratch + "/r/*", scratch + "/i/*", RECEIPT_SCHEMA, ITEM_SCHEMA, scratch + "/live", report=report, months=1, available_now=True))
    assert rows(live.read_live_report(spark, scratch + "/live")) == rows(REPORTS[report](recent_purchases(receipts, items, 1)))
    assert sorted(os.listdir(f"{scratch}/live/arrived")) == ["batch-2", "batch-3", "batch-4", "merged-2", "merged-4"]
    assert not os.path.exists(scratch + "/live/checkpoint/state")


def test_store_performance_keeps_one_line_for_each_receipt(spark, scratch, edge):
    receipts, items = edge
    receipts = receipts.unionByName(receipts)  # repeated ids still multiply
    items = items.withColumn("ITEM_PRICE", F.when(F.col("REWARDS_RECEIPT_ID") != "r01", F.col("ITEM_PRICE")))
    arriving = live.arriving_rows(receipts, items, "store_performance")
    on_batch = live.LiveReport(scratch, "store_performance", months=1)
    on_batch(on_batch.pair(spark, arriving, 0), 0)
    kept = spark.read.parquet(f"{scratch}/arrived/batch-0")
    heads = [c for c in arriving.columns if c not in ("ITEM_PRICE", "DISCOUNTED_PRICE")]
    assert rows(kept.where("SIDE = 'receipts'").select(heads)) == rows(arriving.where("SIDE = 'receipts'").select(heads))
    lines = kept.where("SIDE = 'lines'").select("REWARDS_RECEIPT_ID")
    assert rows(lines) == rows(items.where("REWARDS_RECEIPT_ID IS NOT NULL").select("REWARDS_RECEIPT_ID").distinct())
    assert rows(live.read_live_report(spark, scratch)) == rows(R.store_performance(recent_purchases(receipts, items, 1)))


def test_new_lines_are_read_once(spark, scratch, edge):
    receipts, items = edge
    on_batch = live.LiveReport(scratch, "top_item_by_state", months=1)
    arriving = live.arriving_rows(receipts, items, "top_item_by_state")
    on_batch(on_batch.pair(spark, arriving.where("SIDE = 'lines'"), 0), 0)
    assert live.read_progress(spark, scratch).anchor_micros is None
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        pairs = on_batch.pair(spark, arriving, 1)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan" in line and re.search(r"SIDE#\d+ = lines", line)]
    assert sum("/batch-1" in line for line in scans) == 1 and sum("/batch-0" in line for line in scans) == 1
    # All lines came twice, so every pair is found twice.
    columns = live.report_columns("top_item_by_state")
    expected = rows(join_receipt_items(fill_state(receipts), items).where("RECEIPT_PURCHASE_DATE IS NOT NULL").select(*columns))
    assert rows(pairs) == sorted(expected * 2, key=repr)


@pytest.mark.parametrize("report", ["recent_purchases", "subcategory_contribution"])
def test_purchases_leave_and_replaced_folders_go(spark, scratch, monkeypatch, report):
    monkeypatch.setattr(live, "KEEP_REPLACED", 1)
    on_batch = live.LiveReport(scratch, report, months=1, merge_every=2)
    seen = None
    for n in range(7):
        day = F.timestamp_micros(F.lit((18_000 + 12 * n) * 86_400_000_000))
        batch = spark.range(3).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in PURCHASE_SCHEMA if f.name not in ("STORE_NAME", "SUB_CATEGORY", "ITEM_PRICE", "DISCOUNTED_PRICE", "RECEIPT_PURCHASE_DATE")),
            F.lit("A").alias("STORE_NAME"), F.lit(f"S{n}").alias("SUB_CATEGORY"), F.lit(2.0).alias("ITEM_PRICE"),
            F.lit(1.0).alias("DISCOUNTED_PRICE"), day.alias("RECEIPT_PURCHASE_DATE"))
        on_batch(batch.select(*PURCHASE_COLUMNS), n)
        seen = batch if seen is None else seen.unionByName(batch)
        recent = seen.where(live._in_window((18_000 + 12 * n) * 86_400_000_000, 1, seen, "RECEIPT_PURCHASE_DATE")).select(*PURCHASE_COLUMNS)
        got = live.read_live_purchases(spark, scratch, 1) if report == "recent_purchases" else live.read_live_report(spark, scratch)
        assert rows(got) == rows(REPORTS[report](recent))
    table = live.TABLES[report][0]
    assert sorted(os.listdir(f"{scratch}/{table}")) == ["batch-4", "batch-5", "batch-6", "merged-3", "merged-5"]
    assert rows(spark.read.parquet(live.merged_folder(scratch, table, 5)).selectExpr("min(SUB_CATEGORY)")) == [("S2",)]


def test_state_partitions_apply_to_the_query_only(spark, scratch, edge):
    receipts, items = edge
    _write(receipts, scratch + "/r/c0")
    _write(items, scratch + "/i/c0")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = live.start_live_report(
        spark, scratch + "/r/*", scratch + "/i/*", RECEIPT_SCHEMA, ITEM_SCHEMA, scratch + "/live",
        report="top_item_by_state", months=1, available_now=True, state_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = open(scratch + "/live/checkpoint/offsets/0").read()
    assert '"spark.sql.shuffle.partitions":"3"' in offsets
    assert "RocksDBStateStoreProvider" in offsets
    assert rows(live.read_live_report(spark, scratch + "/live")) == rows(R.top_item_by_state(recent_purchases(receipts, items, 1)))


def test_large_uploads_are_read_by_several_tasks(spark, scratch):
    os.makedirs(scratch + "/in [1]")
    with open(scratch + "/in [1]/receipt_items_1.csv", "w") as handle:
        handle.write("ITEM_PRICE,REWARDS_RECEIPT_ID\n" + "".join(f"{i},r{i}\n" for i in range(40_000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    query = ingest.start_upload_ingest(session, scratch + "/in*", scratch + "/table", scratch + "/ckpt", "items", available_now=True)
    query.awaitTermination()
    got = ingest.read_ingested(spark, scratch + "/table", "items")
    assert got.count() == 40_000 and got.where("REWARDS_RECEIPT_ID = concat('r', cast(ITEM_PRICE AS int))").count() == 40_000
    assert len([f for f in os.listdir(scratch + "/table/batch_id=0") if f.endswith(".parquet")]) > 3


def test_continuous_ingest_drains_and_stops(spark, scratch):
    source = scratch + "/incoming"
    os.makedirs(source)
    with open(f"{source}/receipt_items_0001.csv", "w") as handle:
        handle.write("REWARDS_RECEIPT_ID,ITEM_PRICE,CATEGORY\nr1,2.5,Snacks|\nr1,,\n")
    query = ingest.start_upload_ingest(
        spark, source, scratch + "/table", scratch + "/ckpt", "items", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = rows(ingest.read_ingested(spark, scratch + "/table", "items"))
    assert got == [("r1", None, None, 2.5, None, None, "Snacks|"), ("r1", None, None, None, None, None, None)]


@pytest.mark.parametrize("report, columns", [
    ("store_performance", {"STORE_STATE", "STORE_NAME", "RECEIPT_PURCHASE_DATE", "ITEM_PRICE", "DISCOUNTED_PRICE"}),
    ("subcategory_contribution", {"STORE_NAME", "SUB_CATEGORY", "RECEIPT_PURCHASE_DATE", "ITEM_PRICE", "DISCOUNTED_PRICE"}),
    ("top_item_by_state", {"STORE_STATE", "RECEIPT_DESCRIPTION", "USER_ID", "RECEIPT_PURCHASE_DATE"}),
])
def test_state_holds_what_the_report_needs(report, columns):
    assert set(live.report_columns(report)) == columns
