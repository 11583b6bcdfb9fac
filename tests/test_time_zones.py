"""Month windows are decided on UTC calendar dates whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from support import data_root
from tillroll.plans import folder


def _instants(df):
    return sorted(
        (r.RECEIPT_ID, r.micros)
        for r in df.select("RECEIPT_ID", F.unix_micros("RECEIPT_PURCHASE_DATE").alias("micros")).distinct().collect()
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "Pacific/Auckland"])
def test_recent_purchases_same_in_any_zone(spark, zone):
    path = str(data_root() / "sf0.001")
    expected = _instants(folder.recent_purchases(spark, path, 7))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _instants(folder.recent_purchases(spark, path, 7))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
