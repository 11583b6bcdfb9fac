"""Files-to-files batch jobs.

``run_report`` is the command-line job: six parameters, one report. ``run_all_reports``
writes all three reports from a single read of the inputs, and ``write_purchases_table``
materialises the recent purchases once for later reports.

Parameters are validated before anything is read, and every output path is checked up front,
so a bad call neither computes nor writes anything.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.purchases import recent_purchases
from tillroll.plans.reports import (
    contribution_from_sales,
    rank_items_by_state,
    split_store_performance,
    store_performance_from_revenue,
    subcategory_contribution,
    top_item_by_state,
)
from tillroll.operators.aggregates import agg_state_store_revenue
from tillroll.functions import whole_units
from tillroll.sources.csv import read_items_csv, read_receipts_csv
from tillroll.sources.sinks import check_format, write_report, write_table

REPORTS = ("analytics1", "analytics2", "analytics3")


@dataclass(frozen=True)
class JobParameters:
    report: str
    months: int
    fmt: str
    output: str
    receipts_path: str
    items_path: str


def validate(report, months, fmt, output, receipts_path, items_path) -> JobParameters:
    """Check the six job parameters; ``ValueError`` names the first bad one.

    The report is ``analytics1``-``analytics3`` in any case, months is all digits (zero is
    allowed), the format is csv, json or parquet in any case, and the three paths are
    non-empty.
    """
    name = str(report or "").lower()
    if name not in REPORTS:
        raise ValueError(f"unknown report {report!r}; expected one of {', '.join(REPORTS)}")
    text = str(months) if months is not None else ""
    if not re.fullmatch(r"[0-9]+", text):
        raise ValueError(f"months must be all digits, got {months!r}")
    fmt_name = check_format(fmt)
    for label, value in (("output", output), ("receipts", receipts_path), ("items", items_path)):
        if not value:
            raise ValueError(f"{label} path must not be empty")
    return JobParameters(name, int(text), fmt_name, output, receipts_path, items_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _refuse_existing(spark: SparkSession, paths: list[str]) -> None:
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output path already exists: {', '.join(taken)}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively; only used for folders a job created itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, output: str):
    """Write intermediate tables as Parquet on shared storage, and remove them when the block ends.

    Gives a function that writes a DataFrame and reads it back. The tables lie in the session's
    checkpoint directory, or beside ``output`` if there is none, so they survive lost executors.
    Text inputs allow no column pruning or pushed filters, and a report reads its inputs more than
    once (the anchor probe, then the join); staged, every input file is parsed exactly once.
    """
    base = spark.sparkContext.getCheckpointDir()
    root = f"{base.rstrip('/')}/staged-{uuid.uuid4().hex}" if base else f"{output}-staged-{uuid.uuid4().hex}"

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    try:
        yield stage
    finally:
        delete_path(spark, root)


def report_paths(params: JobParameters) -> list[str]:
    """Output paths of a report: ``output + '1'`` and ``+ '2'`` for analytics1, else ``output``."""
    if params.report == "analytics1":
        return [params.output + "1", params.output + "2"]
    return [params.output]


def run_report(
    spark: SparkSession,
    report: str,
    months,
    fmt: str,
    output: str,
    receipts_path: str,
    items_path: str,
    infer: bool = False,
    timestamp_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> list[str]:
    """Read receipt and line CSV files, compute one report for ``months`` months, write it.

    ``analytics1`` writes the best stores to ``output + '1'`` and the least to
    ``output + '2'``; ``analytics2`` and ``analytics3`` write to ``output``. Returns the
    paths written. Nothing is printed and no report is computed twice.
    """
    params = validate(report, months, fmt, output, receipts_path, items_path)
    paths = report_paths(params)
    _refuse_existing(spark, paths)
    receipts = read_receipts_csv(spark, params.receipts_path, infer, timestamp_format, options)
    items = read_items_csv(spark, params.items_path, infer, timestamp_format, options)
    with staging(spark, params.output) as stage:
        purchases = recent_purchases(stage(receipts, "receipts"), stage(items, "items"), params.months)
        if params.report == "analytics1":
            performance = stage(store_performance_from_revenue(agg_state_store_revenue(purchases)), "performance")
            for part, path in zip(split_store_performance(performance), paths):
                write_report(part, params.fmt, path)
        elif params.report == "analytics2":
            write_report(subcategory_contribution(purchases), params.fmt, paths[0])
        else:
            write_report(top_item_by_state(purchases), params.fmt, paths[0])
    return paths


# Grouping sets of the one-pass pre-aggregate behind ``run_all_reports``.
_STORE_SET = ("STORE_STATE", "STORE_NAME")
_SUBCATEGORY_SET = ("STORE_NAME", "SUB_CATEGORY")
_CUSTOMER_SET = ("STORE_STATE", "RECEIPT_DESCRIPTION", "USER_ID")
_ALL_KEYS = ("STORE_STATE", "STORE_NAME", "SUB_CATEGORY", "RECEIPT_DESCRIPTION", "USER_ID")


def _grouping_id(keys: tuple[str, ...]) -> int:
    """``grouping_id()`` of a grouping set: bit i is set when key i is not grouped."""
    gid = 0
    for i, key in enumerate(_ALL_KEYS):
        if key not in keys:
            gid |= 1 << (len(_ALL_KEYS) - 1 - i)
    return gid


def report_inputs(purchases: DataFrame) -> DataFrame:
    """One aggregate that feeds all three reports: revenue per (state, store), sales per
    (store, sub-category) and the distinct (state, item, user) triples, as grouping sets.

    Purchases are scanned and shuffled once; each set is combined map-side.
    """
    return purchases.groupingSets(
        [list(_STORE_SET), list(_SUBCATEGORY_SET), list(_CUSTOMER_SET)], *_ALL_KEYS
    ).agg(
        F.sum(whole_units(F.col("ITEM_PRICE"))).alias("LIST_SALES"),
        F.sum(whole_units(F.col("DISCOUNTED_PRICE"))).alias("DISCOUNTED_SALES"),
        F.grouping_id().alias("SET_ID"),
    )


def reports_from_inputs(inputs: DataFrame) -> dict[str, DataFrame]:
    """The four report outputs (``'1'``-``'4'``) from :func:`report_inputs`."""
    def grouping_set(keys):
        return inputs.where(F.col("SET_ID") == F.lit(_grouping_id(keys)))

    revenue = grouping_set(_STORE_SET).select(
        "STORE_STATE", "STORE_NAME", F.col("LIST_SALES").alias("TOTAL_REVENUE")
    )
    sales = grouping_set(_SUBCATEGORY_SET).where(F.col("STORE_NAME").isNotNull()).select(
        "STORE_NAME",
        "SUB_CATEGORY",
        F.col("LIST_SALES").alias("INDIVIDUAL_ITEM_TOTAL_PRICE"),
        F.col("DISCOUNTED_SALES").alias("INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE"),
    )
    counts = grouping_set(_CUSTOMER_SET).groupBy("STORE_STATE", "RECEIPT_DESCRIPTION").agg(
        F.count("USER_ID").alias("CUSTOMER_COUNT")
    )
    best, least = split_store_performance(store_performance_from_revenue(revenue))
    return {"1": best, "2": least, "3": contribution_from_sales(sales), "4": rank_items_by_state(counts)}


def run_all_reports(
    spark: SparkSession,
    months,
    fmt: str,
    output: str,
    receipts_path: str,
    items_path: str,
    infer: bool = False,
    timestamp_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Read both inputs once and write all three reports for the same ``months``.

    Best stores go to ``output + '1'``, least stores to ``+ '2'``, sub-category shares to
    ``+ '3'`` and top items to ``+ '4'``. Each input file is parsed once (see
    :func:`staging`), and the shared pre-aggregate is staged as well, so the four writes
    never go back to the inputs. Returns the paths by output tag.
    """
    params = validate("analytics1", months, fmt, output, receipts_path, items_path)
    paths = {tag: params.output + tag for tag in ("1", "2", "3", "4")}
    _refuse_existing(spark, list(paths.values()))
    receipts = read_receipts_csv(spark, params.receipts_path, infer, timestamp_format, options)
    items = read_items_csv(spark, params.items_path, infer, timestamp_format, options)
    with staging(spark, params.output) as stage:
        purchases = recent_purchases(stage(receipts, "receipts"), stage(items, "items"), params.months)
        inputs = stage(report_inputs(purchases), "report-inputs")
        for tag, report in reports_from_inputs(inputs).items():
            write_report(report, params.fmt, paths[tag])
    return paths


def write_purchases_table(purchases: DataFrame, path: str) -> None:
    """Materialise recent purchases as a Parquet table at a new ``path``."""
    if path_exists(purchases.sparkSession, path):
        raise FileExistsError(f"output path already exists: {path}")
    write_table(purchases, "parquet", path)
