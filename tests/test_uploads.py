"""Upload-line scans against a brute-force parse with Python's csv module."""

import csv
import datetime
import re

import pandas as pd
import pytest

from support import data_root
from tillroll.schema import ITEM_COLUMNS, ITEM_SCHEMA, RECEIPT_COLUMNS, RECEIPT_SCHEMA
from tillroll.sources.uploads import csv_files_as_lines, scan_items_typed, scan_receipts_typed

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
INT = re.compile(r"^[+-]?\d+$")


def _value(text, data_type):
    if text is None:
        return None
    name = data_type.typeName()
    if name == "string":
        return text
    if name == "timestamp":
        if not TS.match(text):
            return None
        body = text.rstrip("Z").replace(" ", "T")
        main, _, frac = body.partition(".")
        try:
            value = datetime.datetime.strptime(main, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
        return value + datetime.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)
    if name == "double":
        return float(text) if DEC.match(text) else None
    return int(text) if INT.match(text) else None


def brute_force(lines: pd.DataFrame, marker: str, columns, schema):
    out = []
    types = {f.name: f.dataType for f in schema.fields}
    for _, group in lines[lines.file_name.str.contains(marker, regex=False)].groupby("file_name"):
        texts = [t[:-1] if t.endswith("\r") else t for t in group.sort_values("line_no").text]
        header = next(csv.reader([texts[0]]))
        for line in texts[1:]:
            if not line.strip():
                continue
            fields = next(csv.reader([line]))
            record = dict(zip(header, [f if f != "" else None for f in fields]))
            out.append(tuple(_value(record.get(c), types[c]) for c in columns))
    return sorted(out, key=repr)


def _spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up upload files exercising every line form: CR endings, blank and short lines,
# quoting, reordered and extra header columns, unreadable dates and amounts.
MADE_UP = [
    ("u/p1/receipts_0001.csv", 0, "RECEIPT_ID,USER_ID,STORE_NAME,STORE_CITY,STORE_STATE,RECEIPT_PURCHASE_DATE,RECEIPT_TOTAL,RECEIPT_ITEM_COUNT\r"),
    ("u/p1/receipts_0001.csv", 1, 'a1,u1,"LOZO""S, PHARMACY",Madison,WI ,2021-06-30 14:03:22,12.40,3\r'),
    ("u/p1/receipts_0001.csv", 2, "a2,u2,Elm,,wi,2021-06-30T14:03:22.250Z,$12.40,x\r"),
    ("u/p1/receipts_0001.csv", 3, "\r"),
    ("u/p1/receipts_0001.csv", 4, "a3,u3,Fir"),
    ("u/p1/receipts_0001.csv", 5, "a4,u4,Oak,Austin,TX,6/30/2021,-3,0"),
    ("u/p2/receipts_0002.csv", 0, "STORE_NAME,RECEIPT_ID,RECEIPT_STATUS,USER_ID,RECEIPT_PURCHASE_DATE,STORE_STATE"),
    ("u/p2/receipts_0002.csv", 1, "Birch,b1,FINISHED,u9,2021-02-30 00:00:00,IL"),
    ("u/p2/receipts_0002.csv", 2, '"",b2,PENDING,,2020-01-01T00:00:00,'),
    ("u/p2/receipt_items_0002.csv", 0, "CATEGORY,REWARDS_RECEIPT_ID,ITEM_PRICE,RECEIPT_DESCRIPTION,DISCOUNTED_PRICE,QUANTITY,BRAND"),
    ("u/p2/receipt_items_0002.csv", 1, 'Snacks|,b1,1.50,"MILK ""2%""",1.5,2,B'),
    ("u/p2/receipt_items_0002.csv", 2, "|,b2,abc,tea,,0.5,"),
    ("u/p2/receipt_items_0002.csv", 3, "   "),
]


@pytest.fixture(scope="module")
def made_up(spark):
    return pd.DataFrame(MADE_UP, columns=["file_name", "line_no", "text"])


def test_made_up_receipts(spark, made_up):
    got = _spark_rows(scan_receipts_typed(spark.createDataFrame(made_up)))
    assert got == brute_force(made_up, "/receipts_", RECEIPT_COLUMNS, RECEIPT_SCHEMA)
    by_id = {r[0]: r for r in got}
    assert by_id["a1"][2] == 'LOZO"S, PHARMACY' and by_id["a1"][4] == "WI "
    assert by_id["a2"][6] is None and by_id["a2"][7] is None
    assert by_id["a3"][3:] == (None,) * 5
    assert by_id["a4"][5] is None
    assert by_id["b1"][5] is None and by_id["b2"][2] is None
    assert len(got) == 6


def test_made_up_items(spark, made_up):
    got = _spark_rows(scan_items_typed(spark.createDataFrame(made_up)))
    assert got == brute_force(made_up, "/receipt_items_", ITEM_COLUMNS, ITEM_SCHEMA)
    assert ("b1", 'MILK "2%"', 2.0, 1.5, 1.5, "B", "Snacks|") in got


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_sample_uploads(spark, sample):
    path = data_root() / sample / "upload_lines.parquet"
    if not path.exists():
        pytest.skip("no upload lines")
    lines = pd.read_parquet(path)
    table = spark.read.parquet(str(path))
    assert _spark_rows(scan_receipts_typed(table)) == brute_force(lines, "/receipts_", RECEIPT_COLUMNS, RECEIPT_SCHEMA)
    assert _spark_rows(scan_items_typed(table)) == brute_force(lines, "/receipt_items_", ITEM_COLUMNS, ITEM_SCHEMA)


def test_files_read_whole_match_line_table(spark, made_up, scratch):
    for name, group in made_up.groupby("file_name"):
        target = f"{scratch}/{name.rsplit('/', 1)[1]}"
        with open(target, "w", newline="") as handle:
            handle.write("\n".join(group.sort_values("line_no").text) + "\n")
    from_files = scan_receipts_typed(csv_files_as_lines(spark, scratch))
    assert _spark_rows(from_files) == brute_force(made_up, "/receipts_", RECEIPT_COLUMNS, RECEIPT_SCHEMA)


def test_shuffle_join_beyond_broadcast_limit(spark, made_up, monkeypatch):
    from tillroll.sources import uploads

    table = spark.createDataFrame(made_up)
    expected = _spark_rows(scan_receipts_typed(table))
    monkeypatch.setattr(uploads, "MAX_BROADCAST_HEADER_CHARS", 0)
    assert _spark_rows(uploads.scan_receipts_typed(table)) == expected


def test_read_upload_files_binds_each_header_and_infers_types(spark, scratch):
    from tillroll.sources.uploads import read_upload_files

    # Two made-up upload files; the second orders its columns differently and adds one.
    files = {
        "receipts_0001.csv": ["RECEIPT_ID,STORE_NAME,RECEIPT_PURCHASE_DATE,RECEIPT_TOTAL,RECEIPT_ITEM_COUNT",
                              "a1,Elm,2021-06-30 10:00:00,1.5,2", 'a2,"Oak, Ltd",2021-06-01T08:00:00Z,,3'],
        "receipts_0002.csv": ["RECEIPT_ITEM_COUNT,RECEIPT_STATUS,RECEIPT_TOTAL,RECEIPT_ID,STORE_NAME",
                              "4,FINISHED,12,b1,Fir"],
    }
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w") as handle:
            handle.write("\r\n".join(lines) + "\r\n")
    df = read_upload_files(spark, scratch, "receipts")
    types = dict(df.dtypes)
    assert types["RECEIPT_ITEM_COUNT"] == "bigint" and types["RECEIPT_TOTAL"] == "double"
    assert types["RECEIPT_PURCHASE_DATE"] == "timestamp" and types["USER_ID"] == "string"
    got = {r.RECEIPT_ID: (r.STORE_NAME, r.RECEIPT_TOTAL, r.RECEIPT_ITEM_COUNT) for r in df.collect()}
    assert got == {"a1": ("Elm", 1.5, 2), "a2": ("Oak, Ltd", None, 3), "b1": ("Fir", 12.0, 4)}


def test_a_column_far_to_the_right_is_read(spark):
    # A made-up upload with the receipt id in its 41st column.
    header = ",".join([f"X{i}" for i in range(40)] + ["RECEIPT_ID"])
    lines = [("uploads/receipts_1.csv", 0, header), ("uploads/receipts_1.csv", 1, "," * 40 + "r41")]
    table = spark.createDataFrame(lines, "file_name string, line_no long, text string")
    assert scan_receipts_typed(table).first().RECEIPT_ID == "r41"


def test_upload_files_are_joined_to_their_headers_without_a_shuffle(spark, scratch):
    from tillroll.sources.uploads import read_upload_files

    for n in range(2):
        with open(f"{scratch}/receipt_items_{n}.csv", "w") as handle:
            handle.write("BRAND,REWARDS_RECEIPT_ID\r\n" f"b{n},r{n}\r\n")
    df = read_upload_files(spark, scratch, "items", infer=False)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "hashpartitioning" not in plan
    assert sorted(tuple(r) for r in df.select("REWARDS_RECEIPT_ID", "BRAND").collect()) == [("r0", "b0"), ("r1", "b1")]


def test_headers_stay_apart_from_data_when_files_are_split_anew(spark, scratch):
    from tillroll.sources.uploads import read_upload_files

    expected = []
    for n in range(3):
        data = [f"{i},f{n}r{i}" for i in range(20 * (n + 1))]
        with open(f"{scratch}/receipt_items_{n}.csv", "w") as handle:
            handle.write("\n".join(["ITEM_PRICE,REWARDS_RECEIPT_ID", *data[:5], *["ITEM_PRICE,REWARDS_RECEIPT_ID"] * n, *data[5:]]) + "\n")
        expected += [line.split(",")[1] for line in data] + ["REWARDS_RECEIPT_ID"] * n
    session = spark.newSession()
    df = read_upload_files(session, scratch, "items", infer=False)
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    assert sorted(row.REWARDS_RECEIPT_ID for row in df.collect()) == sorted(expected)
