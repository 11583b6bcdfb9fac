"""Live reports over receipts and lines that stream in, in any order and arbitrarily late.

Every receipt is paired with every line of it, whichever arrives first. What has arrived is kept as a
Parquet table with no more columns than the report needs. A micro-batch joins its new lines with all
receipts so far and its new receipts with the lines before it, so each pair is found once, by ordinary
joins that need no look-up for a single row. A line may come long after its receipt and must still
join, so lines stay; receipts go once they have left the window.

Each report keeps only the tables it needs (:data:`TABLES`). A micro-batch adds its own rows under
its batch id, so that a replayed batch overwrites itself instead of counting twice, and every few
batches the rows so far are merged into one. The N-month window is anchored at the latest joined
purchase seen so far. That date only grows, so a merge drops what has left the window, and the
tables stay as large as the window, however long the stream runs.

* recent purchases keep the pairs themselves; each merge is the exact result table;
* store performance and sub-category contribution keep sums per key and UTC purchase day, plus
  per-timestamp sums sorted by day. The dates a window keeps form an up-set (a later date than a
  kept one is kept: the rounding threshold is at N + 0.5 and the whole-month rules move ages by
  less than 0.15), so every day is kept whole or dropped whole except at most one boundary day,
  read from the per-timestamp sums of that day alone;
* top items keep the latest purchase per (state, item, user): by the same property a user
  counts exactly when that latest purchase is in the window.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import whole_units
from tillroll.operators.prepare import (
    fill_category,
    fill_state,
    join_receipt_items,
    month_age,
    project_items,
    project_receipts,
    window_start_micros,
    with_subcategory,
)
from tillroll.plans import reports as R
from tillroll.plans.jobs import delete_path
from tillroll.schema import ITEM_COLUMNS, PURCHASE_COLUMNS

RECENT_PURCHASES = "recent_purchases"

# The tables that each live report keeps; the first is made from the pairs, the next from the first.
TABLES = {
    RECENT_PURCHASES: ("pairs",),
    "store_performance": ("detail", "daily"),
    "subcategory_contribution": ("detail", "daily"),
    "top_item_by_state": ("latest",),
}
_SUM_KEYS = {
    "store_performance": ("STORE_STATE", "STORE_NAME"),
    "subcategory_contribution": ("STORE_NAME", "SUB_CATEGORY"),
}
_CUSTOMER_KEYS = ("STORE_STATE", "RECEIPT_DESCRIPTION", "USER_ID")
# The column that tells how recent a table's rows are.
_DATES = {"pairs": "RECEIPT_PURCHASE_DATE", "detail": "RECEIPT_PURCHASE_DATE", "latest": "LATEST"}
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DAY_MICROS = 86_400_000_000

# The table of receipts and lines as they arrived.
ARRIVED = "arrived"
# Batches between merges.
MERGE_EVERY = 20
# Batches for which replaced folders stay, for readers that have just opened them.
KEEP_REPLACED = 5


def arriving_rows(receipts: DataFrame, items: DataFrame, report: str) -> DataFrame:
    """Receipts and lines one below the other, told apart by ``SIDE``, with the columns of a report.

    State and category are filled and the sub-category is derived. Rows that can pair with nothing, or
    have no purchase date, are left out.
    """
    heads = fill_state(project_receipts(receipts)).where("RECEIPT_ID IS NOT NULL AND RECEIPT_PURCHASE_DATE IS NOT NULL")
    lines = with_subcategory(fill_category(project_items(items))).where("REWARDS_RECEIPT_ID IS NOT NULL")
    wanted = ("RECEIPT_ID", "REWARDS_RECEIPT_ID", *report_columns(report))
    heads, lines = (df.select(*(c for c in df.columns if c in wanted)) for df in (heads, lines))
    return heads.withColumn("SIDE", F.lit("receipts")).unionByName(lines.withColumn("SIDE", F.lit("lines")), allowMissingColumns=True)


def with_receipt_sums(rows: DataFrame) -> DataFrame:
    """Arriving rows with one line for each receipt, whose prices are the sums of its whole prices.

    Receipts stay as they are, repeated ones too: each has a number of its own while lines are summed.
    """
    prices = ("ITEM_PRICE", "DISCOUNTED_PRICE")
    numbered = rows.withColumn("NUMBER", F.when(F.col("SIDE") == "receipts", F.monotonically_increasing_id()))
    sums = numbered.groupBy(*(c for c in numbered.columns if c not in prices)).agg(*(F.sum(whole_units(F.col(c))).alias(c) for c in prices))
    return sums.select(*rows.columns).sortWithinPartitions("SIDE")


def report_columns(report: str) -> tuple[str, ...]:
    """The columns of the pairs that a report needs."""
    if report == RECENT_PURCHASES:
        return tuple(PURCHASE_COLUMNS)
    if report in _SUM_KEYS:
        return (*_SUM_KEYS[report], "RECEIPT_PURCHASE_DATE", "ITEM_PRICE", "DISCOUNTED_PRICE")
    return (*_CUSTOMER_KEYS, "RECEIPT_PURCHASE_DATE")


class Progress(NamedTuple):
    """Where a batch left the tables: the latest purchase so far and the batch of the last merge."""

    batch_id: int
    anchor_micros: int | None
    merged: int


def read_progress(spark: SparkSession, work: str, before: int | None = None) -> Progress:
    """The last completed batch (before batch ``before``)."""
    if before == 0:
        return Progress(-1, None, -1)
    stored = spark.read.schema("anchor_micros long, merged long, batch_id long").parquet(f"{work}/progress")
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    return Progress(*stored.select(*Progress._fields).orderBy(F.desc("batch_id")).first())


def read_live_purchases(spark: SparkSession, work: str, months: int = 20) -> DataFrame:
    """The last ``months`` months of purchases as of the latest completed batch.

    ``months`` is at most that of the stream, which drops what is older.
    """
    batch_id, anchor, merged = read_progress(spark, work)
    pairs = _table(spark, work, "pairs", merged, batch_id).select(*PURCHASE_COLUMNS)
    start = None if anchor is None else window_start_micros(anchor, months)
    if start is not None:
        pairs = pairs.where(F.col("RECEIPT_PURCHASE_DATE") >= F.timestamp_micros(F.lit(start)))
    return pairs.where(_in_window(anchor, months, pairs, "RECEIPT_PURCHASE_DATE"))


def read_live_report(spark: SparkSession, work: str) -> DataFrame:
    """The report as of the latest completed batch."""
    return spark.read.parquet(f"{work}/result/batch-{read_progress(spark, work).batch_id}")


def _added(batch: DataFrame, report: str, table: str) -> DataFrame:
    """What one micro-batch of dated pairs adds to a table; for ``daily``, what its ``detail`` adds."""
    if table == "pairs":
        return batch
    if table == "latest":
        return batch.groupBy(*_CUSTOMER_KEYS).agg(F.max("RECEIPT_PURCHASE_DATE").alias("LATEST"))
    keys = _SUM_KEYS[report]
    if table == "daily":
        return _summed(batch, *keys, "PURCHASE_DAY")
    if report == "subcategory_contribution":
        batch = batch.where(F.col("STORE_NAME").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("RECEIPT_PURCHASE_DATE") / F.lit(_DAY_MICROS)).cast("int"))
    # Sums of single lines or receipts: they are added up when the table is merged or read.
    return batch.select(
        *keys, day.alias("PURCHASE_DAY"), "RECEIPT_PURCHASE_DATE",
        whole_units(F.col("ITEM_PRICE")).alias("LIST_SALES"), whole_units(F.col("DISCOUNTED_PRICE")).alias("DISCOUNTED_SALES"),
    ).sortWithinPartitions("PURCHASE_DAY")


def _summed(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("LIST_SALES", "DISCOUNTED_SALES")))


def _with_day_bounds(df: DataFrame) -> DataFrame:
    """Add the first and the last moment of ``PURCHASE_DAY``."""
    start = F.unix_date("PURCHASE_DAY").cast("long") * F.lit(_DAY_MICROS)
    return df.withColumn("FIRST", F.timestamp_micros(start)).withColumn("LAST", F.timestamp_micros(start + (_DAY_MICROS - 1)))


def _merged(rows: DataFrame, report: str, table: str, in_window) -> DataFrame:
    """All rows of a table as one, without those that have left the window for good."""
    if table == "pairs":
        return rows.where(in_window(rows, "RECEIPT_PURCHASE_DATE"))
    if table == "latest":
        return rows.where(in_window(rows, "LATEST")).groupBy(*_CUSTOMER_KEYS).agg(F.max("LATEST").alias("LATEST"))
    moment = ["RECEIPT_PURCHASE_DATE"] if table == "detail" else []
    rows = _with_day_bounds(rows).where(in_window(rows, "LAST"))
    return _summed(rows, *_SUM_KEYS[report], "PURCHASE_DAY", *moment).sortWithinPartitions("PURCHASE_DAY")


def _report(report: str, tables: dict[str, DataFrame], in_window) -> DataFrame:
    """The report over everything seen so far, from its tables only."""
    if report == "top_item_by_state":
        latest = _merged(tables["latest"], report, "latest", in_window)
        counts = latest.groupBy("STORE_STATE", "RECEIPT_DESCRIPTION").agg(F.count("USER_ID").alias("CUSTOMER_COUNT"))
        return R.rank_items_by_state(counts)
    daily, detail = tables["daily"], tables["detail"]
    days = _with_day_bounds(daily.select("PURCHASE_DAY").distinct())
    whole, part = in_window(days, "FIRST"), in_window(days, "LAST")
    first_whole, boundary = days.agg(
        F.min(F.when(whole, F.col("PURCHASE_DAY"))), F.min(F.when(part & ~whole, F.col("PURCHASE_DAY")))
    ).first()
    keys = _SUM_KEYS[report]
    sums = daily.where(F.col("PURCHASE_DAY") >= F.lit(first_whole)).drop("PURCHASE_DAY")
    if boundary is not None:
        detail = detail.where(F.col("PURCHASE_DAY") == F.lit(boundary))
        sums = sums.unionByName(detail.where(in_window(detail, "RECEIPT_PURCHASE_DATE")).select(*sums.columns))
    sums = _summed(sums, *keys)
    if report == "store_performance":
        return R.store_performance_from_revenue(sums.select(*keys, F.col("LIST_SALES").alias("TOTAL_REVENUE")))
    return R.contribution_from_sales(sums.select(
        *keys,
        F.col("LIST_SALES").alias("INDIVIDUAL_ITEM_TOTAL_PRICE"),
        F.col("DISCOUNTED_SALES").alias("INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE"),
    ))


def _in_window(anchor_micros: int | None, months: int, df: DataFrame, date_col: str):
    return month_age(df, F.timestamp_micros(F.lit(anchor_micros).cast("long")), date_col) <= F.lit(int(months))


def _table(spark: SparkSession, work: str, table: str, merged: int, batch_id: int) -> DataFrame:
    """A table as of ``batch_id``: the merge of batch ``merged`` and what later batches added."""
    paths = [merged_folder(work, table, merged)] if merged >= 0 else []
    return spark.read.parquet(*paths, *(f"{work}/{table}/batch-{n}" for n in range(merged + 1, batch_id + 1)))


def merged_folder(work: str, table: str, batch_id: int) -> str:
    """Where the merge of ``batch_id`` lies; for recent purchases, the result table."""
    return f"{work}/{table}/merged-{batch_id}"


class LiveReport:
    """Pairs what the micro-batches of one stream bring and keeps its report under ``work`` current.

    A batch writes its own rows, the result and one row of progress; only every ``merge_every``
    batches are the tables written anew. What has been replaced is deleted a few batches later, as
    far as this run wrote it; a restarted stream leaves the last folders of the run before it.
    """

    def __init__(self, work: str, report: str, months: int, merge_every: int = MERGE_EVERY):
        self.work, self.report, self.months, self.merge_every = work, report, months, merge_every
        self.current: dict[str, list[str]] = defaultdict(list)
        self.replaced: list[tuple[int, str]] = []

    def _write(self, df: DataFrame, table: str, path: str) -> None:
        df.write.mode("overwrite").parquet(path)
        self.current[table].append(path)

    def _retire(self, table: str, batch_id: int) -> None:
        """Batches after ``batch_id`` no longer need what ``table`` consists of so far."""
        self.replaced += [(batch_id, path) for path in self.current.pop(table, [])]

    def _delete_replaced(self, spark: SparkSession, batch_id: int) -> None:
        for entry in [e for e in self.replaced if e[0] < batch_id - KEEP_REPLACED]:
            delete_path(spark, entry[1])
            self.replaced.remove(entry)

    def pair(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the arriving rows of a batch and return the pairs that they complete, read by ``spark``."""
        folder = f"{self.work}/{ARRIVED}"
        if self.report == "store_performance":
            # It needs nothing else of a line, so every later batch has fewer lines to read and join.
            rows = with_receipt_sums(rows)
        anchor = read_progress(spark, self.work, before=batch_id).anchor_micros
        start = None if anchor is None else window_start_micros(anchor, self.months)

        def stored(*paths: str) -> DataFrame:
            found = spark.read.schema(rows.schema).parquet(*paths)
            return found if start is None else found.where((F.col("SIDE") == "lines") | (F.col("RECEIPT_PURCHASE_DATE") >= F.timestamp_micros(F.lit(start))))

        # Merges fall on fixed batches, so a replayed batch finds the same folders.
        merged = batch_id - batch_id % MERGE_EVERY
        if batch_id and batch_id == merged:
            before = [merged_folder(self.work, ARRIVED, merged - MERGE_EVERY)] if merged > MERGE_EVERY else []
            before += [f"{folder}/batch-{n}" for n in range(merged - MERGE_EVERY, merged)]
            self._retire(ARRIVED, batch_id)
            self._write(stored(*before).sortWithinPartitions("SIDE"), ARRIVED, merged_folder(self.work, ARRIVED, merged))
        self._write(rows, ARRIVED, f"{folder}/batch-{batch_id}")
        new = stored(f"{folder}/batch-{batch_id}")
        earlier = [merged_folder(self.work, ARRIVED, merged)] if merged else []
        earlier += [f"{folder}/batch-{n}" for n in range(merged, batch_id)]

        def joined(receipts: DataFrame, lines: DataFrame) -> DataFrame:
            receipts, lines = receipts.where("SIDE = 'receipts'"), lines.where("SIDE = 'lines'")
            from_lines = [c for c in report_columns(self.report) if c in (*ITEM_COLUMNS, "SUB_CATEGORY")]
            receipts = receipts.drop("SIDE", "REWARDS_RECEIPT_ID", *from_lines)
            return join_receipt_items(receipts, lines.select("REWARDS_RECEIPT_ID", *from_lines)).select(*report_columns(self.report))

        if not earlier:
            return joined(new, new)
        # A batch has more lines than receipts, so its receipts are the side that is read twice.
        return joined(stored(*earlier, f"{folder}/batch-{batch_id}"), new).unionByName(joined(new, stored(*earlier)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take the pairs of a batch."""
        spark = batch.sparkSession
        self._delete_replaced(spark, batch_id)
        _, anchor, merged = read_progress(spark, self.work, before=batch_id)
        batch = batch.where(F.col("RECEIPT_PURCHASE_DATE").isNotNull())
        names = TABLES[self.report]
        # Noted while the rows are written, so that they are not read again for it.
        latest = Observation()
        for name in names:
            path = f"{self.work}/{name}/batch-{batch_id}"
            if name == names[0]:
                added = _added(batch, self.report, name).observe(latest, F.max(F.unix_micros(_DATES[name])).alias("micros"))
            else:
                added = _added(spark.read.parquet(f"{self.work}/{names[0]}/batch-{batch_id}"), self.report, name)
            self._write(added, name, path)
        anchor = max((m for m in (anchor, latest.get["micros"]) if m is not None), default=None)
        in_window = partial(_in_window, anchor, self.months)
        if batch_id - merged >= self.merge_every:
            for name in names:
                rows = _merged(_table(spark, self.work, name, merged, batch_id), self.report, name, in_window)
                self._retire(name, batch_id)
                self._write(rows, name, merged_folder(self.work, name, batch_id))
            merged = batch_id
        if self.report != RECENT_PURCHASES:
            tables = {name: _table(spark, self.work, name, merged, batch_id) for name in names}
            self._retire("result", batch_id)
            self._write(_report(self.report, tables, in_window), "result", f"{self.work}/result/batch-{batch_id}")
        progress = spark.range(1).select(F.lit(anchor).cast("long").alias("anchor_micros"), F.lit(merged).cast("long").alias("merged"))
        self._retire("progress", batch_id)
        self._write(progress, "progress", f"{self.work}/progress/batch_id={batch_id}")


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session of its own with the same settings, for a query that keeps much state.

    Unless the caller has chosen a state store, it is RocksDB, which need not hold all state in memory.
    """
    session = spark.newSession()
    session.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    if state_partitions is not None:
        session.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    return session


def start_live_report(
    spark: SparkSession,
    receipts_source: str,
    items_source: str,
    receipts_schema: T.StructType,
    items_schema: T.StructType,
    work: str,
    report: str = RECENT_PURCHASES,
    months: int = 20,
    max_files_per_trigger: int = 1,
    available_now: bool = False,
    processing_time: str = "1 minute",
    merge_every: int = MERGE_EVERY,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``report`` (a key of :data:`TABLES`) under ``work`` current.

    Sources are folders of Parquet files that receive new files over time; their schemas are
    given up front. Progress lives under ``work`` as well, so a restart resumes where the last
    completed batch ended. With ``merge_every=1`` the table of recent purchases is itself exact
    after every batch; larger values write less, and :func:`read_live_purchases` is exact with any.

    ``state_partitions`` chooses over how many partitions the joins and sums of a batch are spread,
    instead of the caller's ``spark.sql.shuffle.partitions``. The query runs in a session of its own,
    so the caller's settings stay as they are.
    """
    if report not in TABLES:
        raise ValueError(f"unknown live report {report!r}; expected one of {', '.join(TABLES)}")
    session = stream_session(spark, state_partitions)

    def read(schema, path):
        return session.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger)).parquet(path)

    rows = arriving_rows(read(receipts_schema, receipts_source), read(items_schema, items_source), report)
    live = LiveReport(work, report, months, merge_every)
    # The batches' own session has no adaptive execution, so what they stored is read by another.
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: live(live.pair(session, batch, batch_id), batch_id)).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
