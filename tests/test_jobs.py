"""Batch jobs: parameters, formats, output paths, one-pass all-reports run."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from support import DATA, rows
from tillroll.plans import jobs
from tillroll.plans import reports as R
from tillroll.plans.purchases import recent_purchases
from tillroll.schema import (
    BEST_STORE_SCHEMA,
    CONTRIBUTION_SCHEMA,
    ITEM_COLUMNS,
    PURCHASE_SCHEMA,
    RECEIPT_COLUMNS,
    SHARE_FILE_COLUMN,
    TOP_ITEM_SCHEMA,
)
from tillroll.sources.csv import READ_OPTIONS, read_items_csv, read_receipts_csv, with_empty_text
from tillroll.sources.sinks import write_table

RECEIPTS = str(DATA / "edge_receipts.csv")
ITEMS = str(DATA / "edge_items.csv")


@pytest.mark.parametrize(
    "args",
    [
        ("analytics4", "1", "csv"),
        ("", "1", "csv"),
        ("analytics1", "-1", "csv"),
        ("analytics1", "", "csv"),
        ("analytics1", "1.5", "csv"),
        ("analytics1", "1", "xml"),
        ("analytics1", "1", ""),
    ],
)
def test_bad_parameters_stop_before_any_work(spark, scratch, args):
    report, months, fmt = args
    with pytest.raises(ValueError):
        jobs.run_report(spark, report, months, fmt, scratch + "/out", RECEIPTS, ITEMS)
    assert os.listdir(scratch) == []


@pytest.mark.parametrize("missing", ["output", "receipts", "items"])
def test_empty_paths_rejected(spark, scratch, missing):
    paths = {"output": scratch + "/o", "receipts": RECEIPTS, "items": ITEMS}
    paths[missing] = ""
    with pytest.raises(ValueError):
        jobs.run_report(spark, "analytics2", "1", "csv", paths["output"], paths["receipts"], paths["items"])


def test_typed_and_inferred_reads_agree_on_reports(spark):
    typed = recent_purchases(read_receipts_csv(spark, RECEIPTS), read_items_csv(spark, ITEMS), 1)
    inferred = recent_purchases(read_receipts_csv(spark, RECEIPTS, infer=True), read_items_csv(spark, ITEMS, infer=True), 1)
    assert rows(R.subcategory_contribution(typed)) == rows(R.subcategory_contribution(inferred))


@pytest.mark.parametrize("fmt", ["csv", "JSON", "Parquet"])
def test_analytics1_writes_best_and_least_with_suffixes(spark, scratch, fmt, edge):
    out = scratch + "/perf"
    written = jobs.run_report(spark, "ANALYTICS1", "1", fmt, out, RECEIPTS, ITEMS)
    assert written == [out + "1", out + "2"]
    reader = spark.read.schema(BEST_STORE_SCHEMA)
    best = reader.option("header", "true").csv(written[0]) if fmt == "csv" else reader.format(fmt.lower()).load(written[0])
    expected, _ = R.split_store_performance(R.store_performance(recent_purchases(*edge, 1)))
    assert rows(best) == rows(expected)


def test_trailing_slash_output_gets_suffix_inside(spark, scratch):
    written = jobs.run_report(spark, "analytics1", "1", "parquet", scratch + "/", RECEIPTS, ITEMS)
    assert written == [scratch + "/1", scratch + "/2"]
    assert sorted(os.listdir(scratch)) == ["1", "2"]


def test_analytics2_csv_header_names_share_column(spark, scratch, edge):
    (path,) = jobs.run_report(spark, "analytics2", "1", "csv", scratch + "/c", RECEIPTS, ITEMS)
    header = spark.read.text(path).first().value
    assert header.split(",")[-1] == SHARE_FILE_COLUMN
    back = spark.read.option("header", "true").csv(path, schema=CONTRIBUTION_SCHEMA)
    expected = R.subcategory_contribution(recent_purchases(*edge, 1)).select(
        "STORE_NAME", F.when(F.col("SUB_CATEGORY") != "", F.col("SUB_CATEGORY")).alias("SUB_CATEGORY"),
        "INDIVIDUAL_ITEM_TOTAL_PRICE", "TOTAL_REVENUE", "REVENUE_CONTRIBUTION_BY_PCT")
    assert rows(back) == rows(expected)


def test_existing_output_is_an_error_and_untouched(spark, scratch):
    out = scratch + "/top"
    jobs.run_report(spark, "analytics3", "1", "parquet", out, RECEIPTS, ITEMS)
    before = sorted(os.listdir(out))
    with pytest.raises(FileExistsError):
        jobs.run_report(spark, "analytics3", "1", "parquet", out, RECEIPTS, ITEMS)
    assert sorted(os.listdir(out)) == before


def test_analytics1_checks_both_paths_first(spark, scratch):
    os.makedirs(scratch + "/p2")
    with pytest.raises(FileExistsError):
        jobs.run_report(spark, "analytics1", "1", "json", scratch + "/p", RECEIPTS, ITEMS)
    assert not os.path.exists(scratch + "/p1")


def test_all_reports_match_single_reports(spark, scratch, edge):
    paths = jobs.run_all_reports(spark, "1", "parquet", scratch + "/all", RECEIPTS, ITEMS)
    purchases = recent_purchases(*edge, 1)
    best, least = R.split_store_performance(R.store_performance(purchases))
    assert rows(spark.read.parquet(paths["1"])) == rows(best)
    assert rows(spark.read.parquet(paths["2"])) == rows(least)
    contribution = spark.read.parquet(paths["3"]).withColumnRenamed(SHARE_FILE_COLUMN, "REVENUE_CONTRIBUTION_BY_PCT")
    assert rows(contribution) == rows(R.subcategory_contribution(purchases))
    assert rows(spark.read.schema(TOP_ITEM_SCHEMA).parquet(paths["4"])) == rows(R.top_item_by_state(purchases))


def test_purchases_table_round_trip(spark, scratch, edge):
    purchases = recent_purchases(*edge, 1)
    jobs.write_purchases_table(purchases, scratch + "/purchases")
    back = spark.read.schema(PURCHASE_SCHEMA).parquet(scratch + "/purchases")
    assert rows(back) == rows(purchases)
    assert rows(R.top_item_by_state(back)) == rows(R.top_item_by_state(purchases))
    with pytest.raises(FileExistsError):
        jobs.write_purchases_table(purchases, scratch + "/purchases")


def test_cli_rejects_bad_arguments_without_a_session(capsys):
    from tillroll.cli import main

    assert main(["analytics1", "20", "json", "/tmp/x"]) == 2
    assert main(["analytics9", "20", "json", "/tmp/x", RECEIPTS, ITEMS]) == 2
    assert main(["analytics1", "2o", "json", "/tmp/x", RECEIPTS, ITEMS]) == 2
    assert "invalid arguments" in capsys.readouterr().err


def test_cli_runs_a_report(spark, scratch):
    from tillroll.cli import main

    assert main(["Analytics3", "1", "parquet", scratch + "/top", RECEIPTS, ITEMS]) == 0
    assert spark.read.parquet(scratch + "/top").count() == 4


def test_staged_tables_are_removed_also_after_a_failure(spark, scratch, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    jobs.run_report(spark, "analytics2", "1", "parquet", scratch + "/c", RECEIPTS, ITEMS)
    monkeypatch.setattr(jobs, "write_report", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.run_all_reports(spark, "1", "parquet", scratch + "/all", RECEIPTS, ITEMS)
    assert os.listdir(scratch) == ["c"]


def test_quotes_and_empty_texts_survive_a_job(spark, scratch):
    # A made-up store whose name holds a quote and a comma, and a line with an empty sub-category.
    with open(scratch + "/r.csv", "w") as out:
        out.write(",".join(RECEIPT_COLUMNS) + "\n")
        values = {"RECEIPT_ID": "r1", "STORE_NAME": '"LOZO""S, PHARMACY"', "STORE_STATE": '""', "RECEIPT_PURCHASE_DATE": "2021-06-30", "USER_ID": "u"}
        out.write(",".join(values.get(c, "") for c in RECEIPT_COLUMNS) + "\n")
    with open(scratch + "/i.csv", "w") as out:
        out.write(",".join(ITEM_COLUMNS) + "\n")
        values = {"REWARDS_RECEIPT_ID": "r1", "CATEGORY": "|", "DISCOUNTED_PRICE": "3.0", "ITEM_PRICE": "4.0"}
        out.write(",".join(values.get(c, "") for c in ITEM_COLUMNS) + "\n")
    for infer in (False, True):
        out = f"{scratch}/best{infer}"
        jobs.run_report(spark, "analytics1", "30000", "parquet", out, scratch + "/r.csv", scratch + "/i.csv", infer=infer)
        assert rows(spark.read.parquet(out + "1")) == [("", 'LOZO"S, PHARMACY', 4.0)]
    jobs.run_report(spark, "analytics2", "1", "csv", scratch + "/share", scratch + "/r.csv", scratch + "/i.csv")
    back = with_empty_text(spark.read.options(header="true", **READ_OPTIONS).csv(scratch + "/share"))
    assert back.first()[:2] == ('LOZO"S, PHARMACY', "")


@pytest.mark.parametrize("infer", [False, True])
def test_texts_with_line_breaks_come_back_unchanged(spark, scratch, edge, infer):
    receipts, items = edge
    names = ["Two\nlines", 'a "quoted",\r\nname', '5" pipe', "\n", "plain"]
    receipts = receipts.withColumn("STORE_NAME", F.array(*map(F.lit, names))[F.pmod(F.xxhash64("RECEIPT_ID"), F.lit(5)).cast("int")])
    folder = "in" if infer else "in [1]"
    paths = [f"{scratch}/{folder}/receipts", f"{scratch}/{folder}/items"]
    for df, path in zip((receipts, items), paths):
        write_table(df.repartition(3), "csv", path)
    read = [p.replace("[1]", "*") for p in paths]
    back = read_receipts_csv(spark, read[0], infer)
    assert rows(back.select("RECEIPT_ID", "STORE_NAME")) == rows(receipts.select("RECEIPT_ID", "STORE_NAME"))
    jobs.run_report(spark, "analytics1", "1", "parquet", scratch + "/one", *read, infer=infer)
    written = jobs.run_all_reports(spark, "1", "csv", scratch + "/all", *read, infer=infer)
    best, _ = R.split_store_performance(R.store_performance(recent_purchases(receipts, items, 1)))
    assert any("\n" in r.BEST_SELLING_STORE for r in best.collect())
    assert rows(spark.read.parquet(scratch + "/one1")) == rows(best)
    again = spark.read.options(header="true", multiLine="true", **READ_OPTIONS).schema(BEST_STORE_SCHEMA).csv(written["1"])
    assert rows(with_empty_text(again)) == rows(best)


def test_an_unclosed_quote_costs_one_line_only(spark, scratch):
    with open(scratch + "/items.csv", "w") as handle:
        handle.write('REWARDS_RECEIPT_ID,RECEIPT_DESCRIPTION,QUANTITY,ITEM_PRICE,DISCOUNTED_PRICE,BRAND,CATEGORY\nr1,"cut\nr2,ok,1,2,2,,\nr3,"a, b",1,2,2,,\n')
    assert [r[0] for r in rows(read_items_csv(spark, scratch + "/items.csv").select("REWARDS_RECEIPT_ID"))] == ["r1", "r2", "r3"]


def test_reports_read_compressed_tables(spark, edge, scratch):
    paths = {}
    for fmt in (None, "gzip"):
        where = f"{scratch}/{fmt}"
        for df, name in zip(edge, ("receipts", "items")):
            write_table(df, "csv", f"{where}/{name}", compression=fmt)
        paths[fmt] = jobs.run_all_reports(spark, 20, "json", f"{where}/out", f"{where}/receipts", f"{where}/items")
    assert all(path.name.endswith(".csv.gz") for path in Path(f"{scratch}/gzip/items").glob("part-*"))
    for tag, path in paths["gzip"].items():
        assert rows(spark.read.json(path)) == rows(spark.read.json(paths[None][tag])) != []
