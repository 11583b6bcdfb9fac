"""A stored table of all purchases, divided by month and kept up to date by its changes alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.intermediate import keep
from tillroll.operators.prepare import project_items
from tillroll.plans.history import purchase_month
from tillroll.plans.jobs import path_exists
from tillroll.schema import ITEM_SCHEMA, RECEIPT_COLUMNS, RECEIPT_SCHEMA

TABLE_SCHEMA = T.StructType(
    [*RECEIPT_SCHEMA.fields, T.StructField("SCANNED_AT", T.TimestampType()), *ITEM_SCHEMA.fields[1:], T.StructField("MONTH", T.DateType())]
)
# What tells the versions of a receipt apart: the later scan counts, then the later purchase date.
VERSION = ("SCANNED_AT", "RECEIPT_PURCHASE_DATE")


def read_purchase_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored purchases; a filter on ``MONTH`` reads only those months."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path).where("RECEIPT_ID IS NOT NULL")


def refresh_purchase_table(receipts: DataFrame, items: DataFrame, path: str) -> list:
    """Bring newly scanned receipts into the table under ``path``, which is created if it is missing.

    The table holds every line of each receipt under the month of its purchase. A receipt that was
    scanned again replaces its older version, in another month too; one whose latest version has no
    purchase date leaves the table. Only the months so changed are written, and they are returned.
    Running the same refresh again changes nothing, also if it was stopped half way. Receipts are
    refreshed in the order of their scans, with all their lines in ``items``.
    """
    spark = receipts.sparkSession
    newest = F.max(F.struct(*VERSION, *(c for c in RECEIPT_COLUMNS if c not in ("RECEIPT_ID", *VERSION))))
    scanned = receipts.where("RECEIPT_ID IS NOT NULL").groupBy("RECEIPT_ID").agg(newest.alias("head"))
    scanned = keep(scanned.select("RECEIPT_ID", "head.*"), "scanned")
    # The limit tells the optimizer that there is nothing to join with.
    stored = read_purchase_table(spark, path) if path_exists(spark, path) else spark.createDataFrame([], TABLE_SCHEMA).limit(0)

    held = stored.select("RECEIPT_ID", F.struct(*VERSION).alias("HELD"), "MONTH").join(scanned.select("RECEIPT_ID"), "RECEIPT_ID", "left_semi")
    held = keep(held.distinct(), "held-versions")
    if held.isEmpty():
        new, stale = scanned, held
    else:
        latest = held.groupBy("RECEIPT_ID").agg(F.max("HELD").alias("HELD"))
        scanned = scanned.withColumn("VERSION", F.struct(*VERSION)).join(latest, "RECEIPT_ID", "left")
        # Kept, so that the join with all lines knows how few receipts are new.
        new = keep(scanned.where(F.col("HELD").isNull() | (F.col("VERSION") > F.col("HELD"))).drop("HELD", "VERSION"), "new-receipts")
        stale = scanned.select("RECEIPT_ID", F.greatest("VERSION", "HELD").alias("BEST")).join(held, "RECEIPT_ID").where(F.col("HELD") < F.col("BEST"))
        stale = keep(stale.select("RECEIPT_ID", "HELD", "MONTH"), "stale-versions")

    lines = project_items(items).withColumnRenamed("REWARDS_RECEIPT_ID", "RECEIPT_ID")
    added = new.where("RECEIPT_PURCHASE_DATE IS NOT NULL").join(lines, "RECEIPT_ID")
    added = keep(added.withColumn("MONTH", purchase_month(added)).select(TABLE_SCHEMA.names), "new-purchases")
    grown = {r.MONTH for r in added.select("MONTH").distinct().collect()}
    shrunk = {r.MONTH for r in stale.select("MONTH").distinct().collect()} - grown
    months = sorted(grown | shrunk)
    if months:
        left = stored.where(F.col("MONTH").isin(months)).withColumn("HELD", F.struct(*VERSION)).join(stale.drop("MONTH"), ["RECEIPT_ID", "HELD"], "left_anti")
        # Months are replaced only once all is written, so what stays in them is read from the table itself.
        content = left.select(TABLE_SCHEMA.names).unionByName(added)
        if shrunk:
            # A month that has lost its last receipt keeps one row without any, as only written months are replaced.
            filled = left.where(F.col("MONTH").isin(shrunk)).select("MONTH").distinct()
            gone = spark.createDataFrame([(m,) for m in shrunk], "MONTH date").join(filled, "MONTH", "left_anti")
            content = content.unionByName(gone, allowMissingColumns=True)
        content.hint("rebalance", "MONTH").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("MONTH").parquet(path)
    return months
