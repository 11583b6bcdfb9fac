"""Raw CSV uploads kept as a table of text lines: ``file_name, line_no, text``.

Every file carries its own header in line 0 and may order or add columns as it likes, so
fields are bound to columns by header name per file. The parse runs in Spark: each line is
split into all its fields (doubled quotes inside quotes), joined to its
file's header on ``file_name`` and picked by header position. Headers are one row per file:
they are measured first and broadcast up to :data:`MAX_BROADCAST_HEADER_CHARS`, so the
lines are never shuffled; beyond that the join is an ordinary shuffle join, where adaptive
execution splits a file holding many lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.intermediate import keep
from tillroll.schema import ITEM_COLUMNS, ITEM_SCHEMA, RECEIPT_COLUMNS, RECEIPT_SCHEMA
from tillroll.sources.csv import typed_columns

# Total length of the header lines (one per file) up to which they are broadcast to the lines.
MAX_BROADCAST_HEADER_CHARS = 32 << 20

# File-name markers of the two upload kinds.
RECEIPT_FILES = "/receipts_"
ITEM_FILES = "/receipt_items_"

# One field after its comma: quoted, with doubled quotes inside and perhaps cut short by the end of
# the line, or plain. Possessive, so that long fields need no stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|$)|[^,]*+)'


def _fields(line):
    """All fields of a CSV line, however many; an empty field is null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    unquoted = lambda f: F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')
    return F.transform(raw, lambda f: F.nullif(F.when(f.startswith('"'), unquoted(f)).otherwise(f), F.lit("")))


def bind_by_header(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Pick ``columns`` from the ``fields`` array by their position in the ``header`` array.

    The columns named in ``keep`` come first, as they are.

    A column missing from the header, or a field missing from a short line, is null.
    """
    picked = []
    for name in columns:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        picked.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(name))
    return df.select(*keep, *picked)


def _data_line(line):
    return ~line.rlike(r"^\s*$")


def lines_with_headers(lines: DataFrame) -> DataFrame:
    """Every line after a file's header with its ``fields`` and the file's ``header``, both arrays.

    ``file_name, line_no, line, fields, header``; a trailing carriage return is not part of the
    line, and the header is null for a file without one. Measuring the headers runs one small job
    when this is called.
    """
    clean = _without_return(lines)
    body = clean.where(F.col("line_no") > 0).withColumn("fields", _fields(F.col("line")))
    headers = clean.where(F.col("line_no") == 0).select("file_name", "line")
    return body.join(_headers(headers), "file_name", "left")


def _without_return(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", F.regexp_replace("text", r"\r$", "")).withColumnRenamed("text", "line")


def _headers(first: DataFrame) -> DataFrame:
    """The fields of each file's first ``line`` as its ``header``, broadcast if they are small enough."""
    size = first.agg(F.sum(F.length("line") + F.length("file_name"))).first()[0] or 0
    headers = first.withColumn("header", _fields(F.col("line"))).drop("line")
    return F.broadcast(headers) if size <= MAX_BROADCAST_HEADER_CHARS else headers


def parse_upload_lines(lines: DataFrame, columns: Sequence[str], file_marker: str | None = None) -> DataFrame:
    """Text fields of ``columns`` for every data line, bound by each file's own header.

    Blank lines give no row; a short line gives nulls for its missing fields; an empty field is
    null; a column absent from a file's header is null. Text is otherwise kept exactly.
    """
    if file_marker is not None:
        lines = lines.where(F.col("file_name").contains(file_marker))
    return _data_fields(lines_with_headers(lines), columns)


def _data_fields(body: DataFrame, columns: Sequence[str]) -> DataFrame:
    return bind_by_header(body.where(_data_line(F.col("line")) & F.col("header").isNotNull()), columns)


def scan_receipts_typed(lines: DataFrame) -> DataFrame:
    """Receipt uploads as the eight typed receipt columns; unreadable values become null."""
    text = parse_upload_lines(lines, RECEIPT_COLUMNS, RECEIPT_FILES)
    return typed_columns(text, RECEIPT_SCHEMA, strict=True)


def scan_items_typed(lines: DataFrame) -> DataFrame:
    """Line-item uploads as the seven typed line columns; unreadable values become null."""
    text = parse_upload_lines(lines, ITEM_COLUMNS, ITEM_FILES)
    return typed_columns(text, ITEM_SCHEMA, strict=True)


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``line_no`` 0 for the first line of the part that starts a file, 1 for all others.

    A task reads its parts of files one after another, so a first line is one whose file the line
    before it did not start.
    """
    before = None
    for batch in batches:
        if batch.num_rows:
            name, start, text = batch.columns
            opened = pc.if_else(pc.equal(start, 0), name, pa.scalar(None, name.type))
            previous = pa.concat_arrays([pa.array([before], name.type), opened[:-1]])
            first = pc.and_(opened.is_valid(), pc.fill_null(pc.not_equal(opened, previous), True))
            before = opened[-1].as_py()
            yield pa.RecordBatch.from_arrays([name, pc.if_else(first, 0, 1).cast(pa.int64()), text], ["file_name", "line_no", "text"])


def csv_files_as_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files under ``path`` as upload lines, so that each file is bound by its own header.

    ``line_no`` is 0 for a file's first line and 1 for all others. Large files are split over tasks,
    and however they are split, the first lines stay the same.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("text"),
    ).mapInArrow(_number_lines, "file_name string, line_no long, text string")


def file_lines_with_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The CSV files under ``path`` as :func:`lines_with_headers` gives them, without line numbers.

    The first lines are looked up once and kept, so the files are read twice in all, and their lines
    are not shuffled while the headers can be broadcast.
    """
    lines = csv_files_as_lines(spark, path)
    first = lines.where("line_no = 0").select("file_name", "text").dropDuplicates(["file_name"])
    headers = _headers(_without_return(keep(first, "upload-headers")))
    body = _without_return(lines.where("line_no > 0")).join(headers, "file_name")
    return body.select("file_name", "line", _fields(F.col("line")).alias("fields"), "header")


def infer_text_types(text: DataFrame) -> DataFrame:
    """Give each text column the narrowest type all its non-null values read as.

    Order of preference: bigint, double, timestamp, else string (also for all-null columns).
    One aggregate pass decides every column; only a single row of flags reaches the driver.
    """
    checks = []
    for name in text.columns:
        col = F.col(name)
        for label, data_type in (("long", T.LongType()), ("double", T.DoubleType()), ("ts", T.TimestampType())):
            fits = col.isNull() | col.try_cast(data_type).isNotNull()
            checks.append(F.bool_and(fits).alias(f"{name}\u0001{label}"))
        checks.append(F.count(col).alias(f"{name}\u0001count"))
    flags = text.agg(*checks).first().asDict()
    cols = []
    for name in text.columns:
        data_type = T.StringType()
        if flags[f"{name}\u0001count"]:
            for label, candidate in (("long", T.LongType()), ("double", T.DoubleType()), ("ts", T.TimestampType())):
                if flags[f"{name}\u0001{label}"]:
                    data_type = candidate
                    break
        cols.append(F.col(name) if isinstance(data_type, T.StringType) else F.col(name).try_cast(data_type).alias(name))
    return text.select(*cols)


def read_upload_files(spark: SparkSession, path: str | list[str], kind: str, infer: bool = True) -> DataFrame:
    """CSV upload files under ``path``, each bound by its own header, receipt or line columns.

    ``kind`` is ``'receipts'`` or ``'items'``. With ``infer`` the column types are inferred
    from the data; otherwise the fixed schema is applied as in :func:`scan_receipts_typed`.
    """
    columns, schema = (RECEIPT_COLUMNS, RECEIPT_SCHEMA) if kind == "receipts" else (ITEM_COLUMNS, ITEM_SCHEMA)
    text = _data_fields(file_lines_with_headers(spark, path), columns)
    return infer_text_types(text) if infer else typed_columns(text, schema, strict=True)
