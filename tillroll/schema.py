"""Column names and types of receipts, lines, purchases and reports.

The names are the ones the receipt export and existing report files use, so they are kept
exactly as the receipt export spells them.
"""

from pyspark.sql import types as T

# Receipt header columns the reports use, in output order.
RECEIPT_COLUMNS = (
    "RECEIPT_ID",
    "USER_ID",
    "STORE_NAME",
    "STORE_CITY",
    "STORE_STATE",
    "RECEIPT_PURCHASE_DATE",
    "RECEIPT_TOTAL",
    "RECEIPT_ITEM_COUNT",
)

# Receipt line columns the reports use, in output order.
ITEM_COLUMNS = (
    "REWARDS_RECEIPT_ID",
    "RECEIPT_DESCRIPTION",
    "QUANTITY",
    "ITEM_PRICE",
    "DISCOUNTED_PRICE",
    "BRAND",
    "CATEGORY",
)

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("RECEIPT_ID", T.StringType()),
        T.StructField("USER_ID", T.StringType()),
        T.StructField("STORE_NAME", T.StringType()),
        T.StructField("STORE_CITY", T.StringType()),
        T.StructField("STORE_STATE", T.StringType()),
        T.StructField("RECEIPT_PURCHASE_DATE", T.TimestampType()),
        T.StructField("RECEIPT_TOTAL", T.DoubleType()),
        T.StructField("RECEIPT_ITEM_COUNT", T.LongType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("REWARDS_RECEIPT_ID", T.StringType()),
        T.StructField("RECEIPT_DESCRIPTION", T.StringType()),
        T.StructField("QUANTITY", T.DoubleType()),
        T.StructField("ITEM_PRICE", T.DoubleType()),
        T.StructField("DISCOUNTED_PRICE", T.DoubleType()),
        T.StructField("BRAND", T.StringType()),
        T.StructField("CATEGORY", T.StringType()),
    ]
)

# Columns of the recent purchases table that every report reads.
PURCHASE_COLUMNS = RECEIPT_COLUMNS + (
    "RECEIPT_DESCRIPTION",
    "QUANTITY",
    "ITEM_PRICE",
    "DISCOUNTED_PRICE",
    "BRAND",
    "SUB_CATEGORY",
)

PURCHASE_SCHEMA = T.StructType(
    list(RECEIPT_SCHEMA.fields)
    + [f for f in ITEM_SCHEMA.fields if f.name not in ("REWARDS_RECEIPT_ID", "CATEGORY")]
    + [T.StructField("SUB_CATEGORY", T.StringType())]
)

# The literal that replaces a missing state or category.
OTHER = "Other"

# The percentage column as reports name it in memory, and as it is spelled in written files.
SHARE_COLUMN = "REVENUE_CONTRIBUTION_BY_PCT"
SHARE_FILE_COLUMN = "REVENUE_CONTRIBUTION_BY_%"

BEST_STORE_SCHEMA = T.StructType(
    [
        T.StructField("STORE_STATE", T.StringType()),
        T.StructField("BEST_SELLING_STORE", T.StringType()),
        T.StructField("TOTAL_REVENUE", T.DoubleType()),
    ]
)

LEAST_STORE_SCHEMA = T.StructType(
    [
        T.StructField("STORE_STATE", T.StringType()),
        T.StructField("LEAST_SELLING_STORE", T.StringType()),
        T.StructField("TOTAL_REVENUE", T.DoubleType()),
    ]
)

CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("STORE_NAME", T.StringType()),
        T.StructField("SUB_CATEGORY", T.StringType()),
        T.StructField("INDIVIDUAL_ITEM_TOTAL_PRICE", T.DoubleType()),
        T.StructField("TOTAL_REVENUE", T.DoubleType()),
        T.StructField(SHARE_COLUMN, T.LongType()),
    ]
)

TOP_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("STORE_STATE", T.StringType()),
        T.StructField("RECEIPT_DESCRIPTION", T.StringType()),
        T.StructField("CUSTOMER_COUNT", T.LongType()),
    ]
)

# Stored layouts of the receipt tables, given up front so that reads need no schema pass.
RECEIPTS_TABLE_SCHEMA = T.StructType(
    list(RECEIPT_SCHEMA.fields)
    + [T.StructField("SCANNED_AT", T.TimestampType()), T.StructField("RECEIPT_STATUS", T.StringType())]
)

ITEMS_TABLE_SCHEMA = T.StructType(
    [ITEM_SCHEMA.fields[0], T.StructField("ITEM_INDEX", T.IntegerType())] + list(ITEM_SCHEMA.fields[1:])
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)
