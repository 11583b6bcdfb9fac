"""Receipts that were handed in more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.items import folded_description

DAY_MICROS = 86_400_000_000


def basket_fingerprints(items: DataFrame) -> DataFrame:
    """``RECEIPT_ID, BASKET, LINES``: equal baskets, and practically only those, have equal fingerprints.

    A basket says how many lines have each item and price; folded spellings are equal, and so are
    nulls. Its fingerprint combines 128 bits of hash per entry in any order, so a receipt's lines
    are never gathered.
    """
    item = folded_description(F.col("RECEIPT_DESCRIPTION"))
    entries = items.where("REWARDS_RECEIPT_ID IS NOT NULL").groupBy(F.col("REWARDS_RECEIPT_ID").alias("RECEIPT_ID"), item.alias("ITEM"), "ITEM_PRICE").agg(
        F.count_distinct("ITEM_INDEX").alias("LINES"))
    # Hashing skips nulls, so they are marked.
    entry = ("LINES", F.col("ITEM").isNull(), "ITEM", F.col("ITEM_PRICE").isNull(), "ITEM_PRICE")
    halves = (F.bit_xor(F.xxhash64(F.lit(salt), *entry)) for salt in (1, 2))
    return entries.groupBy("RECEIPT_ID").agg(
        F.struct(F.count("*").alias("entries"), F.sum("LINES").alias("lines"), *halves).alias("BASKET"), F.sum("LINES").alias("LINES"))


def duplicate_receipt_claims(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts with the same basket as one bought at most a week earlier.

    Receipts with equal baskets stand in order of their earliest purchase time, then id; each is
    compared with the one directly before it. ``SAME_CUSTOMER`` and ``SAME_STORE`` tell whether both
    were ever scanned with one customer or store name. Receipts of a common basket are split by day:
    the first of a day follows the last of the latest day before, and days are few.
    """
    store = F.upper(F.trim("STORE_NAME"))
    heads = receipts.groupBy("RECEIPT_ID").agg(
        F.min("RECEIPT_PURCHASE_DATE").alias("TIME"), F.collect_set("USER_ID").alias("USERS"), F.collect_set(store).alias("STORES"),
    ).where("TIME IS NOT NULL")
    day = F.floor(F.unix_micros("TIME") / DAY_MICROS)
    claims = heads.join(basket_fingerprints(items), "RECEIPT_ID").withColumn("DAY", day)

    order, row = ("TIME", "RECEIPT_ID"), F.struct("TIME", "RECEIPT_ID", "USERS", "STORES")
    in_day = Window.partitionBy("BASKET", "DAY").orderBy(*order)
    lasts = claims.groupBy("BASKET", "DAY").agg(F.max(row).alias("LAST"))
    carried = lasts.select("BASKET", "DAY", F.lag("LAST").over(Window.partitionBy("BASKET").orderBy("DAY")).alias("CARRIED"))
    claims = claims.withColumn("BEFORE", F.lag(row).over(in_day)).join(carried, ["BASKET", "DAY"])
    claims = claims.withColumn("BEFORE", F.coalesce("BEFORE", "CARRIED")).where(F.unix_micros("TIME") - F.unix_micros("BEFORE.TIME") <= 7 * DAY_MICROS)
    return claims.select(
        "RECEIPT_ID", F.col("BEFORE.RECEIPT_ID").alias("EARLIER_RECEIPT_ID"), "LINES",
        F.arrays_overlap("USERS", "BEFORE.USERS").alias("SAME_CUSTOMER"), F.arrays_overlap("STORES", "BEFORE.STORES").alias("SAME_STORE"),
    )
