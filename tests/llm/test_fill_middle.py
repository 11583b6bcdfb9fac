"""Rearranged texts against a plain cut by regular expression. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.fill_middle import WaveletMatrix, fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_like_by_expression_and_come_back(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é😀 \n\t<SP>$1\\", k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "\n\n", "a", "a <P> b", "<<", "x" * 300_000, "ä ö " * 40_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1), (None, "a b c", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    out = fill_in_middle(df).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (-1 if r[0] is None else r[0])
    assert [tuple(r)[:-1] for r in sorted(out, key=key)] == [(i, *expected(i, t)) for i, t, *_ in sorted(rows, key=key)]
    assert [r.back for r in sorted(out, key=key)] == [t or "" for _, t, *_ in sorted(rows, key=key)]
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle(df.limit(0)).count() == 0


def test_ranks_equal_plain_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 1000):
        classes = rng.integers(0, 8, n).astype(np.uint8)
        matrix = WaveletMatrix(classes)
        for kind in range(8):
            assert matrix.rank(kind, np.arange(n + 1)).tolist() == [int((classes[:i] == kind).sum()) for i in range(n + 1)]
