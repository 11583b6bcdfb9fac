"""How stores and customers develop over time, and which receipts the reports miscount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import utc_wall_clock, whole_units
from tillroll.operators.intermediate import keep
from tillroll.plans.items import folded_description

# Values that a price sketch keeps on its finest level; rank errors stay below 1 %.
SKETCH_SIZE = 400


def purchase_day(purchases: DataFrame) -> Column:
    """UTC day of the purchase."""
    tz = purchases.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.to_date(utc_wall_clock(F.col("RECEIPT_PURCHASE_DATE"), tz))


def purchase_month(purchases: DataFrame) -> Column:
    """First day of the UTC month of the purchase."""
    return F.trunc(purchase_day(purchases), "month")


def store_monthly_revenue(purchases: DataFrame) -> DataFrame:
    """List-price revenue of every store and month beside that of the month directly before.

    ``PREVIOUS_REVENUE`` is null when the store has no purchases in that month.
    """
    monthly = purchases.groupBy("STORE_STATE", "STORE_NAME", purchase_month(purchases).alias("MONTH")).agg(
        F.sum(whole_units(F.col("ITEM_PRICE"))).alias("TOTAL_REVENUE")
    )
    earlier = Window.partitionBy("STORE_STATE", "STORE_NAME").orderBy("MONTH")
    adjacent = F.lag("MONTH").over(earlier) == F.add_months("MONTH", -1)
    return monthly.withColumn("PREVIOUS_REVENUE", F.when(adjacent, F.lag("TOTAL_REVENUE").over(earlier)))


def item_price_changes(purchases: DataFrame) -> DataFrame:
    """Each item's price per unit in a store on a day beside that of the latest earlier day.

    A day's price is the mean over its lines. Lines without a store name, description, price or
    quantity, and those with a price or quantity of 0 or less (coupons, refunds), do not count. Lines
    are summed by day before they meet, so an item on very many receipts is as short as any other.
    """
    item = ["STORE_STATE", "STORE_NAME", "RECEIPT_DESCRIPTION"]
    sold = purchases.where("STORE_NAME IS NOT NULL AND RECEIPT_DESCRIPTION IS NOT NULL AND ITEM_PRICE > 0 AND QUANTITY > 0")
    daily = sold.groupBy(*item, purchase_day(purchases).alias("PURCHASE_DAY")).agg(F.avg(F.col("ITEM_PRICE") / F.col("QUANTITY")).alias("PRICE"))
    earlier = Window.partitionBy(*item).orderBy("PURCHASE_DAY")
    daily = daily.withColumn("PREVIOUS_DAY", F.lag("PURCHASE_DAY").over(earlier)).withColumn("PREVIOUS_PRICE", F.lag("PRICE").over(earlier))
    return daily.where("PREVIOUS_DAY IS NOT NULL").withColumn("RATIO", F.col("PRICE") / F.col("PREVIOUS_PRICE"))


def price_sketches(purchases: DataFrame) -> DataFrame:
    """``ITEM, MONTH, SKETCH``: a mergeable summary of each item's prices per unit in a month.

    Spellings are folded. Lines without a price or quantity above 0 (coupons, refunds) do not count.
    """
    sold = purchases.where("RECEIPT_DESCRIPTION IS NOT NULL AND ITEM_PRICE > 0 AND QUANTITY > 0")
    price = F.col("ITEM_PRICE") / F.col("QUANTITY")
    return sold.groupBy(folded_description(F.col("RECEIPT_DESCRIPTION")).alias("ITEM"), purchase_month(purchases).alias("MONTH")).agg(
        F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("SKETCH"))


def item_price_quantiles(sketches: DataFrame) -> DataFrame:
    """The lower tenth, middle and upper tenth of each item's prices per month and per year.

    Years are merged from the :func:`price_sketches` of their months, so stored months need no second
    look at their purchases. A quantile's true rank is within 1 % of the asked one, and few prices are
    kept exactly.
    """
    yearly = sketches.groupBy("ITEM", F.trunc("MONTH", "year").alias("START")).agg(F.kll_merge_agg_double("SKETCH").alias("SKETCH"))
    both = sketches.select("ITEM", F.lit("month").alias("PERIOD"), F.col("MONTH").alias("START"), "SKETCH").unionByName(
        yearly.withColumn("PERIOD", F.lit("year")))
    quantile = lambda q: F.kll_sketch_get_quantile_double("SKETCH", F.lit(q))
    return both.select("ITEM", "PERIOD", "START", F.kll_sketch_get_n_double("SKETCH").alias("LINES"),
                       quantile(0.1).alias("LOW_PRICE"), quantile(0.5).alias("MIDDLE_PRICE"), quantile(0.9).alias("HIGH_PRICE"))


def forecast_subcategory_sales(purchases: DataFrame, season: int = 12) -> DataFrame:
    """Expected list-price sales of each sub-category in the latest three months, beside the real ones.

    Only earlier months count. A sub-category's monthly sales are too few to carry a trend of their
    own, so it is given its share of the last ``season`` months, and the trend comes from the sales of all
    sub-categories over the same months. Sub-categories without earlier purchases have no row.
    """
    monthly = keep(
        purchases.groupBy("SUB_CATEGORY", purchase_month(purchases).alias("MONTH"))
        .agg(F.coalesce(F.sum(whole_units(F.col("ITEM_PRICE"))), F.lit(0.0)).alias("SALES")),
        "monthly-sales",
    )
    start = monthly.agg(F.add_months(F.max("MONTH"), -2)).scalar()
    months = monthly.withColumn("AT", F.months_between("MONTH", start))
    past = months.where((F.col("AT") < 0) & (F.col("AT") >= -season))
    total = past.groupBy("AT").agg(F.sum("SALES").alias("SALES"))
    trend = total.agg(F.regr_slope("SALES", "AT").alias("SLOPE"), F.regr_intercept("SALES", "AT").alias("LEVEL"), F.avg("SALES").alias("MEAN"), F.sum("SALES").alias("ALL_SALES"))
    known = months.where("AT < 0").select("SUB_CATEGORY").distinct()
    own = past.groupBy("SUB_CATEGORY").agg(F.sum("SALES").alias("OWN"))
    ahead = known.join(own, "SUB_CATEGORY", "left").withColumn("AT", F.explode(F.array(*(F.lit(float(m)) for m in range(3)))))
    real = months.where("AT >= 0").select("SUB_CATEGORY", "AT", "SALES")
    expected = F.coalesce(F.col("LEVEL") + F.col("SLOPE") * F.col("AT"), "MEAN")
    forecast = F.coalesce(expected * F.try_divide("OWN", "ALL_SALES"), F.lit(0.0))
    return ahead.crossJoin(F.broadcast(trend)).join(real, ["SUB_CATEGORY", "AT"], "left").select(
        "SUB_CATEGORY", F.add_months(start, F.col("AT").cast("int")).alias("MONTH"), forecast.alias("FORECAST"), F.coalesce("SALES", F.lit(0.0)).alias("ACTUAL"))


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Share of customers who buy again in later months, by the month of their first purchase."""
    active = purchases.where(F.col("USER_ID").isNotNull()).select("USER_ID", purchase_month(purchases).alias("MONTH")).distinct()
    active = active.withColumn("COHORT_MONTH", F.min("MONTH").over(Window.partitionBy("USER_ID")))
    later = F.months_between("MONTH", "COHORT_MONTH").cast("int")
    counts = active.groupBy("COHORT_MONTH", later.alias("MONTHS_LATER")).agg(F.count("*").alias("CUSTOMERS"))
    size = F.first("CUSTOMERS").over(Window.partitionBy("COHORT_MONTH").orderBy("MONTHS_LATER"))
    return counts.withColumn("COHORT_SIZE", size).withColumn("RETENTION", F.col("CUSTOMERS") / F.col("COHORT_SIZE"))


def receipt_audit(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipt ids that the reports drop or count more than once, one row per id and problem.

    ``no_receipt`` and ``no_lines`` lack the other side; ``repeated_receipt`` and ``repeated_line``
    have rows more than once; ``item_count`` has another number of lines than its header says.
    """
    headers = receipts.groupBy("RECEIPT_ID").agg(
        F.count("*").alias("RECEIPT_ROWS"), F.min("RECEIPT_ITEM_COUNT").alias("least"), F.max("RECEIPT_ITEM_COUNT").alias("most")
    )
    # Counted per line first, so that an id with very many lines is never sorted in one task.
    lines = (
        items.groupBy(F.col("REWARDS_RECEIPT_ID").alias("RECEIPT_ID"), "ITEM_INDEX").agg(F.count("*").alias("n"))
        .groupBy("RECEIPT_ID").agg(F.sum("n").alias("LINE_ROWS"), F.count("ITEM_INDEX").alias("LINES"))
    )
    ids = headers.join(lines, "RECEIPT_ID", "full").fillna(0, ["RECEIPT_ROWS", "LINE_ROWS", "LINES"])
    receipt_rows, line_rows, lines = (F.col(c) for c in ("RECEIPT_ROWS", "LINE_ROWS", "LINES"))
    problems = {
        "no_receipt": receipt_rows == 0,
        "no_lines": line_rows == 0,
        "repeated_receipt": receipt_rows > 1,
        "repeated_line": line_rows > lines,
        "item_count": (receipt_rows > 0) & (line_rows > 0) & ((F.col("least") != lines) | (F.col("most") != lines)),
    }
    found = F.array_compact(F.array(*(F.when(test, name) for name, test in problems.items())))
    return ids.select("RECEIPT_ID", F.explode(found).alias("PROBLEM"), receipt_rows, line_rows, lines)
