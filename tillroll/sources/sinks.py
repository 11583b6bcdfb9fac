"""Writing reports and tables.

Formats are ``csv`` (with a header), ``json`` (JSON Lines) and ``parquet``, in any letter
case. An unknown format is rejected before any work, and an existing path is an error:
nothing is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.schema import SHARE_COLUMN, SHARE_FILE_COLUMN

FORMATS = ("csv", "json", "parquet")

# How report columns are spelled in written files.
FILE_COLUMN_NAMES = {SHARE_COLUMN: SHARE_FILE_COLUMN}


def check_format(fmt: str) -> str:
    """The lower-case format name, or ``ValueError`` for anything but csv, json or parquet."""
    name = (fmt or "").lower()
    if name not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return name


def write_table(df: DataFrame, fmt: str, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new ``path``; fails if the path exists.

    CSV doubles quotes inside quotes, writes an empty text as ``""`` and a null as nothing,
    and keeps leading and trailing blanks of text values and writes timestamps with
    microseconds and an explicit zone, so text and instants read back unchanged. Without
    ``compression`` (such as ``gzip``) each format keeps Spark's own.
    """
    name = check_format(fmt)
    writer = df.write.mode("errorifexists").format(name)
    if name == "csv":
        writer = writer.options(
            header="true",
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)


def write_report(report: DataFrame, fmt: str, path: str) -> None:
    """Write a report under its file column names (the share column as ``..._BY_%``)."""
    renamed = report
    for col, file_name in FILE_COLUMN_NAMES.items():
        if col in report.columns:
            renamed = renamed.withColumnRenamed(col, file_name)
    write_table(renamed, fmt, path)
