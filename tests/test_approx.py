"""Estimated distinct customers stay within the stated error of the exact counts."""

import pytest
from pyspark.sql import functions as F

from support import data_root
from tillroll.plans import folder


@pytest.fixture(scope="module")
def counts(spark):
    path = str(data_root() / "sf0.01")
    exact = folder.agg_distinct_customers(spark, path).withColumnRenamed("CUSTOMER_COUNT", "EXACT")
    approx = folder.approx_distinct_customers(spark, path)
    return exact, approx, path


def test_same_groups_and_error_bounds(counts):
    exact, approx, _ = counts
    key = [F.coalesce(F.col(c), F.lit("\u0000")) for c in ("STORE_STATE", "RECEIPT_DESCRIPTION")]
    joined = exact.select(*[k.alias(f"k{i}") for i, k in enumerate(key)], "EXACT").join(
        approx.select(*[k.alias(f"k{i}") for i, k in enumerate(key)], "CUSTOMER_COUNT"), ["k0", "k1"], "full_outer")
    rows = joined.collect()
    assert all(r.EXACT is not None and r.CUSTOMER_COUNT is not None for r in rows)
    errors = [abs(r.CUSTOMER_COUNT - r.EXACT) / r.EXACT for r in rows if r.EXACT > 0]
    assert all(r.CUSTOMER_COUNT == 0 for r in rows if r.EXACT == 0)
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_item_is_near_best(spark, counts):
    exact, _, path = counts
    best = {r.STORE_STATE: r.m for r in exact.groupBy("STORE_STATE").agg(F.max("EXACT").alias("m")).collect()}
    lookup = {(r.STORE_STATE, r.RECEIPT_DESCRIPTION): r.EXACT for r in exact.collect()}
    chosen = folder.approx_top_item_by_state(spark, path).collect()
    assert {r.STORE_STATE for r in chosen} == set(best)
    close = 0
    for r in chosen:
        true_count = lookup[(r.STORE_STATE, r.RECEIPT_DESCRIPTION)]
        assert true_count >= 0.9 * best[r.STORE_STATE]
        close += abs(r.CUSTOMER_COUNT - true_count) <= 0.05 * true_count
    assert close >= 0.95 * len(chosen)
