"""Reports stay exact when one receipt holds most of the lines and the join is split."""

import pytest
from pyspark.sql import functions as F

from support import rows
from tillroll.plans import reports as R
from tillroll.plans.purchases import recent_purchases

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture()
def hot(edge):
    receipts, items = edge
    # Built for the test: r01's lines repeated 300 times make one receipt id hold most rows.
    repeated = items.where(F.col("REWARDS_RECEIPT_ID") == "r01").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(300)))
    ).drop("copy")
    return receipts, items.unionByName(repeated)


def _reports(receipts, items):
    purchases = recent_purchases(receipts, items, 1)
    return [rows(R.store_performance(purchases)), rows(R.subcategory_contribution(purchases)),
            rows(R.top_item_by_state(purchases))]


def test_skew_split_join_gives_the_same_reports(spark, hot):
    expected = _reports(*hot)
    saved = {key: spark.conf.get(key, None) for key in FORCED}
    for key, value in FORCED.items():
        spark.conf.set(key, value)
    try:
        got = _reports(*hot)
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert got == expected
    best = {r[0]: r for r in expected[0] if r[1] == "best"}
    assert best["WI"][3] == 101.0 + 300 * 97.0
