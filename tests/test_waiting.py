"""Waiting receipts, reported and withdrawn over several runs of the stream. All scans are made up."""

import datetime

from tillroll.schema import ITEMS_TABLE_SCHEMA, RECEIPTS_TABLE_SCHEMA
from tillroll.streaming import waiting

DAY = datetime.datetime(2021, 1, 1)


def test_receipts_are_reported_when_due_and_withdrawn(spark, scratch):
    arrived = [0, 0]

    def receipts(*scans):
        table = [(i, None, None, None, None, None, None, None, DAY + datetime.timedelta(days=d, microseconds=us), "FINISHED") for i, d, us in scans]
        spark.createDataFrame(table, RECEIPTS_TABLE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/r/{arrived[0]}")
        arrived[0] += 1

    def lines(*ids):
        spark.createDataFrame([(i, 0, *[None] * 6) for i in ids], ITEMS_TABLE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/i/{arrived[1]}")
        arrived[1] += 1

    def report():
        waiting.start_waiting_receipts(spark, f"{scratch}/r/*", f"{scratch}/i/*", scratch + "/w", available_now=True).awaitTermination()
        return {r.RECEIPT_ID: ((r.WAITING_SINCE - DAY).days, r.WAITING_DAYS) for r in waiting.read_waiting_receipts(spark, scratch + "/w").collect()}

    receipts(("a", 0, 0), ("b", 1, 0), ("c", 1, 5), ("d", 2, 0))
    lines("d", "later")
    assert report() == {}
    receipts(("a", 20, 0), ("later", 31, 0), ("e", 31, 4))  # c has waited one microsecond less than 30 days
    assert report() == {"a": (0, 31), "b": (1, 30)}
    receipts(("f", 40, 0))
    lines("b", "x")
    assert report() == {"a": (0, 40), "c": (1, 38)}
    receipts(("b", 75, 0), ("g", 75, 0))
    assert report() == {"a": (0, 75), "c": (1, 73), "e": (31, 43), "f": (40, 35)}
    assert report() == {"a": (0, 75), "c": (1, 73), "e": (31, 43), "f": (40, 35)}


def test_a_batch_reports_at_once_and_again_when_replayed(spark, scratch):
    watch, day = waiting._Watch(scratch, 30), waiting.DAY_MICROS
    touched = lambda *rows: spark.createDataFrame(rows, "RECEIPT_ID string, SINCE long, LAST long, LINED boolean")
    batches = [touched(("a", 0, 0, False), ("b", day, day, False)), touched(("c", 31 * day, 31 * day, False)), touched(("a", 0, 0, True))]
    for n in (0, 1, 1, 2, 2):
        watch(batches[n], n)
    changes = spark.read.parquet(scratch + "/changes").where("WHAT != 'scanned'").select("batch_id", "RECEIPT_ID", "WHAT").collect()
    assert sorted(map(tuple, changes)) == [(1, "a", "reported"), (2, "a", "withdrawn")]
