import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def edge(spark):
    """The hand-made edge tables: receipts and lines covering every rule of the reports."""
    from support import DATA
    from tillroll.schema import ITEM_SCHEMA, RECEIPT_SCHEMA

    receipts = spark.read.csv(str(DATA / "edge_receipts.csv"), header=True, schema=RECEIPT_SCHEMA)
    items = spark.read.csv(str(DATA / "edge_items.csv"), header=True, schema=ITEM_SCHEMA)
    return receipts, items
