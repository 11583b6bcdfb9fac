"""Latest receipt versions and normalised store names, on made-up rows."""

from datetime import datetime

from support import rows
from tillroll.operators.cleaning import latest_receipt_versions, normalize_store_names
from tillroll.schema import RECEIPTS_TABLE_SCHEMA

D = datetime(2021, 6, 1)


def _receipts(spark, data):
    return spark.createDataFrame(data, RECEIPTS_TABLE_SCHEMA)


def test_latest_version_wins_and_repeats_collapse(spark):
    data = [
        ("a", "u", "S", "C", "WI", D, 5.0, 1, datetime(2021, 6, 2), "SUBMITTED"),
        ("a", "u", "S", "C", "WI", D, 6.0, 1, datetime(2021, 6, 9), "FINISHED"),
        ("b", "u", "S", "C", "WI", D, 1.0, 1, datetime(2021, 6, 2), "FINISHED"),
        ("b", "u", "S", "C", "WI", D, 1.0, 1, datetime(2021, 6, 2), "FINISHED"),
        ("c", None, "S", "C", None, D, 2.0, 1, datetime(2021, 6, 3), "FINISHED"),
        ("c", "u", "S", "C", "WI", D, 2.0, 1, datetime(2021, 6, 3), "FINISHED"),
    ]
    got = {r.RECEIPT_ID: r for r in latest_receipt_versions(_receipts(spark, data)).collect()}
    assert len(got) == 3
    assert got["a"].RECEIPT_TOTAL == 6.0 and got["a"].RECEIPT_STATUS == "FINISHED"
    assert got["c"].USER_ID == "u" and got["c"].STORE_STATE == "WI"


def test_normalize_store_names(spark):
    data = [
        ("a", "u", " Northgate Foods", "C", "wi ", D, 1.0, 1, D, "FINISHED"),
        ("b", "u", "NORTHGATE FOODS", "C", "WI", D, 1.0, 1, D, "FINISHED"),
        ("c", "u", "   ", "C", None, D, 1.0, 1, D, "FINISHED"),
    ]
    got = rows(normalize_store_names(_receipts(spark, data)).select("RECEIPT_ID", "STORE_NAME", "STORE_STATE"))
    assert got == [("a", "NORTHGATE FOODS", "WI"), ("b", "NORTHGATE FOODS", "WI"), ("c", None, None)]
