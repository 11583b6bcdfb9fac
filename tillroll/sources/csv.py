"""Receipt and line CSV files with a header row.

Two modes:

* ``infer=True`` reads with Spark's type inference. It
  costs an extra pass over the files and turns all-digit ids into numbers.
* ``infer=False`` (the default) reads every field as text, selects the wanted columns by
  header name and converts them with ``try_cast``: one pass, no surprise types, and an
  unreadable value becomes null instead of failing the job.

Either way columns are picked by name, so extra columns and any column order are fine. Quoted texts
may hold line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import ITEM_COLUMNS, ITEM_SCHEMA, RECEIPT_COLUMNS, RECEIPT_SCHEMA

# Field patterns accepted by the strict conversion used for raw uploads.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_PATTERN = r"^[+-]?\d+$"

# Times without a zone, and days alone, as the lenient conversion meets them.
ZONELESS_TIME = r"^\d+-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?$"
DAY = r"^\d+-\d{1,2}-\d{1,2}$"

# Standard CSV: quotes inside quotes are doubled. A quoted empty text is read as this character,
# which no export holds, to tell it from a missing value.
EMPTY_TEXT = "\x01"
READ_OPTIONS = {"escape": '"', "emptyValue": EMPTY_TEXT, "timeZone": "UTC"}


def to_timestamp_utc(text: Column, strict: bool = False, fmt: str | None = None) -> Column:
    """Text to a timestamp read as UTC, null when unreadable.

    Strict mode accepts only ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``, with an
    optional fraction and ``Z``. Otherwise anything ``CAST(... AS TIMESTAMP)`` reads is taken,
    or ``fmt`` when given (for exports such as ``M/d/yyyy``).
    """
    if fmt is not None:
        read = F.try_to_timestamp(text, F.lit(fmt))
        zoned = any(letter in re.sub("'[^']*'", "", fmt) for letter in "XxZzVO")
        return read if zoned else F.from_utc_timestamp(read, F.current_timezone())
    if not strict:
        bare = F.trim(text)
        utc = F.when(bare.rlike(ZONELESS_TIME), F.concat(bare, F.lit("Z"))).when(bare.rlike(DAY), F.concat(bare, F.lit("T00:00:00Z")))
        return F.coalesce(utc, text).try_cast(T.TimestampType())
    utc = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), utc.try_cast(T.TimestampType()))


def convert_text(text: Column, data_type: T.DataType, strict: bool, timestamp_format: str | None = None) -> Column:
    """Text to ``data_type``; null when unreadable."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampType):
        return to_timestamp_utc(text, strict, timestamp_format)
    if strict and isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    if strict and isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def typed_columns(
    text: DataFrame,
    schema: T.StructType,
    strict: bool = False,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Convert text columns to ``schema`` by name; a column missing from ``text`` is null."""
    present = set(text.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = convert_text(F.col(field.name), field.dataType, strict, timestamp_format)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return text.select(*cols)


def _read(
    spark: SparkSession,
    path: str | list[str],
    names: tuple[str, ...],
    schema: T.StructType,
    infer: bool,
    timestamp_format: str | None,
    options: Mapping[str, str] | None,
) -> DataFrame:
    options = {"header": "true", **READ_OPTIONS, **dict(options or {})}
    broken = [] if "multiLine" in options else files_with_line_breaks(spark, path, options.get("quote", '"'))
    reader = spark.read.options(**options)
    if infer:
        return with_empty_text(reader.options(inferSchema="true", **({"multiLine": "true"} if broken else {})).csv(path).select(*names))
    text = reader.csv(path)
    if broken:
        whole = spark.read.options(**options, multiLine="true").schema(text.schema).csv([literal_path(unquote(file)) for file in broken])
        text = text.where(~F.col("_metadata.file_path").isin(broken)).select(*names).unionByName(whole.select(*names))
    return typed_columns(with_empty_text(text.select(*names)), schema, timestamp_format=timestamp_format)


def literal_path(path: str) -> str:
    """A path that Spark takes as it is, not as a pattern."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def files_with_line_breaks(spark: SparkSession, path: str | list[str], quote: str = '"') -> list[str]:
    """The files in which a quoted text goes on over several lines.

    Such a text leaves a line with an odd number of quotes, and another closes it. These files are
    read whole; all others stay split over tasks. One pass over the lines finds them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))
    lines = spark.read.text(path).where(F.contains("value", F.lit(quote))).select(F.col("_metadata.file_path").alias("file"), quotes.alias("n"))
    files = lines.groupBy("file").agg(F.sum("n").alias("n"), F.max(F.col("n") % 2).alias("odd"))
    return sorted(row.file for row in files.where("odd = 1 AND n % 2 = 0").select("file").collect())


def with_empty_text(df: DataFrame) -> DataFrame:
    """Turn the marker of a quoted empty text back into the empty text."""
    kinds = dict(df.dtypes)
    unmarked = lambda c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c)
    return df.select(*(unmarked(c) if kinds[c] == "string" else F.col(c) for c in df.columns))


def read_receipts_csv(
    spark: SparkSession,
    path: str | list[str],
    infer: bool = False,
    timestamp_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Receipt CSV file(s) with a header, as the eight receipt columns."""
    return _read(spark, path, RECEIPT_COLUMNS, RECEIPT_SCHEMA, infer, timestamp_format, options)


def read_items_csv(
    spark: SparkSession,
    path: str | list[str],
    infer: bool = False,
    timestamp_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Receipt-line CSV file(s) with a header, as the seven line columns."""
    return _read(spark, path, ITEM_COLUMNS, ITEM_SCHEMA, infer, timestamp_format, options)
