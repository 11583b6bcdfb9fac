"""Readers and writers: receipt CSV files, raw upload lines, and report sinks."""

from tillroll.sources.csv import read_items_csv, read_receipts_csv, typed_columns
from tillroll.sources.sinks import write_report, write_table
from tillroll.sources.uploads import (
    csv_files_as_lines,
    infer_text_types,
    parse_upload_lines,
    read_upload_files,
    scan_items_typed,
    scan_receipts_typed,
)

__all__ = [
    "csv_files_as_lines",
    "infer_text_types",
    "parse_upload_lines",
    "read_upload_files",
    "read_items_csv",
    "read_receipts_csv",
    "scan_items_typed",
    "scan_receipts_typed",
    "typed_columns",
    "write_report",
    "write_table",
]
