"""Every uploaded line lands once, typed or in quarantine. The lines are made up for the test."""

from support import data_root, rows
from tillroll.plans import folder
from tillroll.plans.intake import landed_lines, take_in_uploads
from tillroll.sources.uploads import csv_files_as_lines, read_upload_files

RECEIPTS = ["RECEIPT_ID,STORE_NAME,RECEIPT_PURCHASE_DATE,RECEIPT_TOTAL,RECEIPT_ITEM_COUNT\r",
            'r1,"A, ""B""",2021-06-30,1.5,2\r', "r2,A,6/3/2021,,", "r3,A,2021-06-30T10:00:00.5Z,-1,3", "   ", "",
            "r4,A,2021-02-30,1,1", "r5,A,,$12.40,1", "r6,A,,1,1.5", "r7,A,,1", "r8,A,,1,1,", ",,,,", "r9,A,2021-06-30 10:00,1,1"]
ITEMS = ["QUANTITY,REWARDS_RECEIPT_ID,NOTE", "1,r1,x", "one,r1,x", ",r2,"]


def test_each_line_lands_once(spark, scratch):
    lines = [("/x/receipts_1.csv", n, t) for n, t in enumerate(RECEIPTS)] + [("/x/receipt_items_1.csv", n, t) for n, t in enumerate(ITEMS)]
    lines += [("/x/receipts_2.csv", 5, "r1,A"), ("/x/notes.csv", 0, "a"), ("/x/notes.csv", 1, "b")]
    take_in_uploads(spark.createDataFrame(lines, "file_name string, line_no long, text string"), scratch + "/out")
    got = {(r[0][3:-4], r[1]): r[3] if r[2] else False for r in landed_lines(spark, scratch + "/out").collect()}
    assert got == {
        ("receipts_1", 1): "r1", ("receipts_1", 2): "r2", ("receipts_1", 3): "r3", ("receipts_1", 11): None,
        **{("receipts_1", n): False for n in (6, 7, 8, 9, 10, 12)},
        ("receipt_items_1", 1): "r1", ("receipt_items_1", 2): False, ("receipt_items_1", 3): "r2",
        ("receipts_2", 5): False, ("notes", 1): False,
    }
    dates = spark.read.parquet(scratch + "/out/receipts").selectExpr("unix_millis(RECEIPT_PURCHASE_DATE)", "STORE_NAME")
    assert rows(dates)[0:3] == sorted([(1625011200000, 'A, "B"'), (1622678400000, "A"), (1625047200500, "A")], key=repr)
    reasons = {r.LINE_NO: r.REASON for r in spark.read.parquet(scratch + "/out/quarantine").where("FILE_NAME LIKE '%receipts_1%'").collect()}
    assert reasons[9] == "4 fields under 5 names" and reasons[7] == "cannot read RECEIPT_TOTAL"


def test_sample_uploads_land_whole(spark, scratch):
    lines = folder.upload_lines_table(spark, str(data_root() / "sf0.001"))
    take_in_uploads(lines, scratch + "/out")
    expected = lines.where("line_no > 0 AND trim(regexp_replace(text, '\\r$', '')) != ''").select("file_name", "line_no")
    assert rows(landed_lines(spark, scratch + "/out").select("FILE_NAME", "LINE_NO")) == rows(expected)


def test_one_large_upload_is_split_over_tasks(spark, scratch):
    with open(scratch + "/receipts_1.csv", "w") as handle:
        handle.write("STORE_NAME,RECEIPT_ID\r\n" + "".join(f"S{n},r{n}\r\n" for n in range(20_000)))
    with open(scratch + "/receipts_2.csv", "w") as handle:
        handle.write("RECEIPT_ID,STORE_NAME\nx,S\nRECEIPT_ID,STORE_NAME")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        lines = csv_files_as_lines(spark, scratch + "/*.csv")
        assert lines.selectExpr("spark_partition_id() AS task").distinct().count() > 3
        got = read_upload_files(spark, scratch + "/*.csv", "receipts", infer=False).select("RECEIPT_ID", "STORE_NAME")
        assert rows(got) == sorted([(f"r{n}", f"S{n}") for n in range(20_000)] + [("x", "S"), ("RECEIPT_ID", "STORE_NAME")], key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
