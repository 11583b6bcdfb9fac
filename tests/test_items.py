"""Item pairs, recommendations and predicted categories on small made-up tables."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from support import data_root
from tillroll.plans import folder


def test_predicted_categories_occur_and_cover_every_description(spark):
    path = str(data_root() / "sf0.001")
    items = folder.items_table(spark, path)
    known = {r[0] for r in items.select("CATEGORY").distinct().collect()} - {None}
    got = folder.predict_missing_category(spark, path).collect()
    missing = items.where("CATEGORY IS NULL AND RECEIPT_DESCRIPTION IS NOT NULL").select("RECEIPT_DESCRIPTION").distinct()
    assert {r.PREDICTED_CATEGORY for r in got} <= known
    assert len(got) == missing.count()
