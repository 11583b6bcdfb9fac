"""Intake of uploaded CSV lines: typed tables for what can be read, quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.jobs import path_exists, staging
from tillroll.schema import ITEM_COLUMNS, ITEM_SCHEMA, RECEIPT_COLUMNS, RECEIPT_SCHEMA
from tillroll.sources.csv import convert_text, to_timestamp_utc
from tillroll.sources.uploads import ITEM_FILES, RECEIPT_FILES, bind_by_header, lines_with_headers

# Days without a time that uploads may hold besides full timestamps: form and pattern.
DAY_FORMATS = {"yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$", "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$"}
PLACE = ("FILE_NAME", "LINE_NO")


def _value(field: T.StructField) -> Column:
    text = F.col(field.name)
    value = convert_text(text, field.dataType, strict=True)
    if isinstance(field.dataType, T.TimestampType):
        days = (F.when(text.rlike(pattern), to_timestamp_utc(text, fmt=fmt)) for fmt, pattern in DAY_FORMATS.items())
        value = F.coalesce(value, *days)
    return value


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not blank, with its typed fields and the ``REASON`` it cannot be accepted.

    The reason is null for accepted lines. ``KIND`` is ``receipts`` or ``items``, by the file's name.
    """
    name = F.col("file_name")
    body = lines_with_headers(lines).where(F.trim("line") != "").select(
        name.alias("FILE_NAME"), F.col("line_no").alias("LINE_NO"), F.col("line").alias("TEXT"), "fields", "header",
        F.when(name.contains(ITEM_FILES), "items").when(name.contains(RECEIPT_FILES), "receipts").alias("KIND"),
        F.when(F.col("header").isNull(), "no header")
        .when(F.size("fields") != F.size("header"), F.format_string("%d fields under %d names", F.size("fields"), F.size("header")))
        .alias("shape"),
    )
    bound = bind_by_header(body, (*RECEIPT_COLUMNS, *ITEM_COLUMNS), keep=(*PLACE, "TEXT", "KIND", "shape"))
    fields = [*RECEIPT_SCHEMA.fields, *ITEM_SCHEMA.fields]
    unread = F.concat_ws(", ", *(F.when(F.col(f.name).isNotNull() & _value(f).isNull(), f.name) for f in fields))
    reason = F.coalesce(
        F.when(F.col("KIND").isNull(), "neither receipts nor lines"), "shape",
        F.when(unread != "", F.concat(F.lit("cannot read "), unread)),
    )
    return bound.select(*PLACE, "TEXT", "KIND", reason.alias("REASON"), *(_value(f).alias(f.name) for f in fields))


def take_in_uploads(lines: DataFrame, output: str) -> None:
    """Write accepted receipts, accepted receipt lines and rejected lines under ``output``.

    The tables are ``receipts``, ``receipt_items`` and ``quarantine``; every line that is not blank
    lands in exactly one of them, with its file and line number. Lines are parsed once.
    """
    spark = lines.sparkSession
    if path_exists(spark, output):
        raise FileExistsError(f"output path already exists: {output}")
    with staging(spark, output) as stage:
        checked = stage(checked_lines(lines), "lines")
        accepted = checked.where("REASON IS NULL")
        accepted.where("KIND = 'receipts'").select(*PLACE, *RECEIPT_COLUMNS).write.parquet(f"{output}/receipts")
        accepted.where("KIND = 'items'").select(*PLACE, *ITEM_COLUMNS).write.parquet(f"{output}/receipt_items")
        checked.where("REASON IS NOT NULL").select(*PLACE, "TEXT", "REASON").write.parquet(f"{output}/quarantine")


def landed_lines(spark: SparkSession, output: str) -> DataFrame:
    """Where each line went: ``FILE_NAME, LINE_NO, ACCEPTED, RECEIPT_ID`` over the three tables."""
    def landed(table: str, accepted: bool, receipt_id: Column) -> DataFrame:
        return spark.read.parquet(f"{output}/{table}").select(
            *PLACE, F.lit(accepted).alias("ACCEPTED"), receipt_id.cast("string").alias("RECEIPT_ID"))

    return (
        landed("receipts", True, F.col("RECEIPT_ID"))
        .unionByName(landed("receipt_items", True, F.col("REWARDS_RECEIPT_ID")))
        .unionByName(landed("quarantine", False, F.lit(None)))
    )
