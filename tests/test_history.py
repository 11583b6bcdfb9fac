"""Reports over time against plain Python on a small made-up table of purchases."""

from datetime import date, datetime

from support import rows
from tillroll.operators.prepare import utc_purchase_times, window_start_micros
from tillroll.plans.history import customer_retention, store_monthly_revenue


def purchases(spark):
    data = [
        ("WI", "A", "u1", datetime(2021, 1, 31, 23, 59), 2.5),
        ("WI", "A", "u1", datetime(2021, 2, 1), 3.5),
        ("WI", "A", "u2", datetime(2021, 2, 2), None),
        ("WI", "A", "u2", datetime(2021, 4, 2), 1.0),
        ("WI", None, None, datetime(2021, 4, 2), None),
    ]
    return spark.createDataFrame(data, "STORE_STATE string, STORE_NAME string, USER_ID string, RECEIPT_PURCHASE_DATE timestamp, ITEM_PRICE double")


def test_monthly_revenue_compares_with_the_month_directly_before(spark):
    assert rows(store_monthly_revenue(purchases(spark))) == sorted([
        ("WI", "A", date(2021, 1, 1), 2.0, None),
        ("WI", "A", date(2021, 2, 1), 4.0, 2.0),
        ("WI", "A", date(2021, 4, 1), 1.0, None),
        ("WI", None, date(2021, 4, 1), None, None),
    ], key=repr)


def test_retention_by_first_month(spark):
    assert rows(customer_retention(purchases(spark))) == sorted([
        (date(2021, 1, 1), 0, 1, 1, 1.0),
        (date(2021, 1, 1), 1, 1, 1, 1.0),
        (date(2021, 2, 1), 0, 1, 1, 1.0),
        (date(2021, 2, 1), 2, 1, 1, 1.0),
    ], key=repr)


def test_days_and_zoneless_times_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for kind in ("DATE '2021-06-30'", "TIMESTAMP_NTZ '2021-06-30 00:00:00'"):
            df = utc_purchase_times(spark.sql(f"SELECT {kind} AS RECEIPT_PURCHASE_DATE"))
            assert df.selectExpr("unix_seconds(RECEIPT_PURCHASE_DATE)").first()[0] == 1625011200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_window_before_all_time_has_no_start():
    assert window_start_micros(1625011200 * 10**6, 30_000) is None
