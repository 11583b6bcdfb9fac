"""Stores, claims, prices and customers over time: reference SQL, brute force and forecast quality."""

import datetime
from collections import defaultdict
from itertools import product
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from support import data_root, rows
from tillroll.operators.intermediate import shared_folder
from tillroll.plans import folder
from tillroll.plans import reference_sql as S
from tillroll.plans.claims import duplicate_receipt_claims
from tillroll.plans.customers import purchase_sequences
from tillroll.plans.history import item_price_quantiles, price_sketches
from tillroll.plans.stores import store_name_clusters

CASES = {
    "store_name_clusters": S.STORE_NAME_CLUSTERS_SQL,
    "duplicate_receipt_claims": S.DUPLICATE_RECEIPT_CLAIMS_SQL,
    "item_price_changes": S.ITEM_PRICE_CHANGES_SQL,
    "brand_switching": S.BRAND_SWITCHING_SQL,
}
TABLES = pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])


def plain(rows_):
    return sorted((tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in rows_), key=repr)


@TABLES
@pytest.mark.parametrize("query", CASES)
def test_matches_reference(spark, name, query):
    path = str(data_root() / name)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("receipts", "receipt_items"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    df, result = getattr(folder, query)(spark, path), con.execute(CASES[query])
    assert df.columns == [c[0] for c in result.description]
    assert plain(df.collect()) == plain(result.fetchall())


def test_names_one_edit_apart_share_a_cluster(spark):
    names = ["Mart", " MART ", "MARTS", "MRT", "MR", "SMART", "ART", "X", "Y", "TRAM", "Ma-rt", "MA--RT", "é", "éa", "", " ", None]
    df = spark.createDataFrame([(f"r{i % 9}", n) for i, n in enumerate(names)], "RECEIPT_ID string, STORE_NAME string")
    got = {r.STORE_NAME: (r.CLUSTER_NAME, r.NAMES, r.RECEIPTS) for r in store_name_clusters(df).collect()}
    assert set(got) == set(names) - {"", " ", None}
    assert got["Mart"] == got[" MART "] == got["MR"] == got["MA--RT"] and got["Mart"][:2] == ("MART", 8)
    assert got["X"] == got["Y"] == got["é"] and got["X"][:2] == ("X", 4) and got["TRAM"] == ("TRAM", 1, 1)


def test_claims_of_a_common_basket_follow_each_other(spark):
    day = datetime.datetime(2021, 3, 1, 23)
    at = [0, 1, 24 * 7 + 1, 24 * 14 + 1, 24 * 14 + 1, 24 * 21 + 2, 24 * 21 + 3]  # hours
    receipts = spark.createDataFrame(
        [(f"r{i}", day + datetime.timedelta(hours=h), f"u{i % 2}" if i else None, "a ") for i, h in enumerate(at)],
        "RECEIPT_ID string, RECEIPT_PURCHASE_DATE timestamp, USER_ID string, STORE_NAME string")
    lines = [(f"r{i}", n, text, price) for i in range(len(at)) for n, (text, price) in enumerate([("C0LA ", 1.0), ("COLA", 1.0), (None, None)])]
    items = spark.createDataFrame(lines + lines[:4], "REWARDS_RECEIPT_ID string, ITEM_INDEX int, RECEIPT_DESCRIPTION string, ITEM_PRICE double")
    got = rows(duplicate_receipt_claims(receipts, items))
    assert got == [("r1", "r0", 3, False, True), ("r2", "r1", 3, False, True), ("r3", "r2", 3, False, True), ("r4", "r3", 3, False, True), ("r6", "r5", 3, False, True)]


def test_price_quantiles_are_close_in_rank(spark):
    prices = [(f"r{i}", " tea0" if i % 2 else " TEAO ", "2020-%02d-15" % (i % 12 + 1), float(i * 7919 % 10_007 + 1), 1.0) for i in range(10_006)]
    prices += [("x", "RARE", "2021-01-01", p, 2.0) for p in (2.0, 4.0, 6.0, -1.0)] + [("x", None, "2021-01-01", 1.0, 1.0)]
    df = spark.createDataFrame(prices, "RECEIPT_ID string, RECEIPT_DESCRIPTION string, d string, ITEM_PRICE double, QUANTITY double")
    got = item_price_quantiles(price_sketches(df.withColumn("RECEIPT_PURCHASE_DATE", F.to_timestamp("d")))).collect()
    assert len(got) == 12 + 1 + 2
    (year,) = [r for r in got if r.PERIOD == "year" and r.ITEM == " TEAO"]
    assert (year.START, year.LINES) == (datetime.date(2020, 1, 1), 10_006)
    for share, price in ((0.1, year.LOW_PRICE), (0.5, year.MIDDLE_PRICE), (0.9, year.HIGH_PRICE)):
        assert abs(sum(p[3] <= price for p in prices[:10_006]) / 10_006 - share) <= 0.01
    assert [(r.LINES, r.LOW_PRICE, r.MIDDLE_PRICE, r.HIGH_PRICE) for r in got if r.ITEM == "RARE"] == [(3, 1.0, 2.0, 3.0)] * 2


def follow(history, sequence):
    day = ""
    for value in sequence:
        day = next((d for d in history.get(value, ()) if d > day), None)
        if day is None:
            return False
    return True


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sequences_equal_a_plain_search(spark, name):
    purchases = folder.recent_purchases(spark, str(data_root() / name), 31)
    kept = purchases.where("USER_ID IS NOT NULL AND SUB_CATEGORY NOT IN ('Other', '')")
    days = kept.select("USER_ID", F.date_format("RECEIPT_PURCHASE_DATE", "yyyy-MM-dd").alias("d"), "SUB_CATEGORY").distinct().collect()
    histories = defaultdict(lambda: defaultdict(list))
    for r in sorted(days):
        histories[r.USER_ID][r.SUB_CATEGORY].append(r.d)
    values = sorted({r.SUB_CATEGORY for r in days})
    counts, level, expected = {}, [()], []
    while level:
        grown = []
        for sequence, value in product(level, values):
            longer = (*sequence, value)
            if len(longer) < 3 or longer[1:] in counts:
                n = sum(follow(h, longer) for h in histories.values())
                if 100 * n >= 5 * len(histories):
                    counts[longer] = n
                    grown.append(longer)
        level = grown
    expected = [("|".join(s), len(s), n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1]
    assert expected and rows(purchase_sequences(purchases)) == sorted(expected, key=repr)


def test_sequences_are_counted_without_a_row_for_each_customer_that_follows_them(spark):
    """All 400 customers, made up for the test, buy the same seven values in order: 120 sequences, all frequent."""
    kept = Path(shared_folder(spark))
    before = set(kept.glob("*"))
    day = F.timestamp_seconds(F.col("n") * 86_400)
    bought = spark.range(400).select(F.concat(F.lit("u"), "id").alias("USER_ID"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("n"))
    bought = bought.select("USER_ID", F.concat(F.lit("v"), "n").alias("SUB_CATEGORY"), day.alias("RECEIPT_PURCHASE_DATE"))
    got = purchase_sequences(bought).collect()
    assert len(got) == 2**7 - 1 - 7 and {(r.CUSTOMERS, r.CONFIDENCE) for r in got} == {(400, 1.0)}
    written = sum(spark.read.parquet(str(path)).count() for path in set(kept.glob("*")) - before)
    assert written <= 400 * 7 + 400


def test_no_sequences_without_purchases(spark):
    purchases = folder.recent_purchases(spark, str(data_root() / "sf0.001"), 31)
    assert purchase_sequences(purchases.limit(0)).count() == 0
    assert purchase_sequences(purchases.where("SUB_CATEGORY = 'Other'")).columns == ["SEQUENCE", "STEPS", "CUSTOMERS", "CONFIDENCE"]


@pytest.mark.parametrize("name, most", [("sf0.001", 1.2), ("sf0.01", 0.95), ("odd", 0.95), ("sf0.1", 0.95)])
def test_forecast_beats_the_last_months(spark, name, most):
    path = str(data_root() / name)
    got = folder.forecast_subcategory_sales(spark, path).toPandas()
    assert got["FORECAST"].notna().all() and not got.duplicated(["SUB_CATEGORY", "MONTH"]).any()
    assert (got.groupby("SUB_CATEGORY").size() == 3).all()
    sales = folder.recent_purchases(spark, path, 31).groupBy("SUB_CATEGORY", F.trunc("RECEIPT_PURCHASE_DATE", "month").alias("MONTH"))
    sales = sales.agg(F.sum(F.bround("ITEM_PRICE", 0)).alias("SALES")).toPandas().fillna({"SALES": 0.0})
    start = min(got["MONTH"])
    before = sales[(sales["MONTH"] < start) & (sales["MONTH"] >= (datetime.date(start.year, start.month, 1) - datetime.timedelta(days=75)).replace(day=1))]
    assert before["MONTH"].nunique() == 3 and set(got["SUB_CATEGORY"]) == set(sales[sales["MONTH"] < start]["SUB_CATEGORY"])
    plain_mean = got["SUB_CATEGORY"].map(before.groupby("SUB_CATEGORY")["SALES"].sum() / 3).fillna(0)
    ratio = (got["FORECAST"] - got["ACTUAL"]).abs().sum() / (plain_mean - got["ACTUAL"]).abs().sum()
    assert ratio <= most, ratio
    real = sales.set_index(["SUB_CATEGORY", "MONTH"])["SALES"]
    assert all(real.get((r.SUB_CATEGORY, r.MONTH), 0.0) == r.ACTUAL for r in got.itertuples())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_returning_customers_are_ranked_higher(spark, name):
    got = folder.predict_customer_return(spark, str(data_root() / name)).toPandas()
    assert got["PROBABILITY"].between(0, 1).all() and got["USER_ID"].is_unique
    place, back = got["PROBABILITY"].rank(), got["RETURNED"]
    area = (place[back].sum() - back.sum() * (back.sum() + 1) / 2) / (back.sum() * (~back).sum())
    assert area >= 0.6, area
    assert abs(got["PROBABILITY"].mean() - back.mean()) <= 0.15
