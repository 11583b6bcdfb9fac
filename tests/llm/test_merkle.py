"""The hash tree against one built in a single loop. All documents are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle as M

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int, tree string, proof string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build(hashes):
    """Root and, for each leaf, its steps as pairs of the hashes before and after its own."""
    steps, groups = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        above, merged = [], []
        for start in range(0, len(hashes), 3):
            run = hashes[start : start + 3]
            for i in range(len(run)):
                for member in groups[start + i]:
                    steps[member].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(sha("".join(run)))
            merged.append(sum(groups[start : start + 3], []))
        hashes, groups = above, merged
    return hashes[0], steps


@pytest.mark.parametrize("sizes", [[2300, 700, 730, 729, 1, 0], [1], [1, 1], [3, 1, 0, 0, 5, 2, 1]])
def test_manifest_equals_a_tree_built_at_once(spark, sizes):
    rng = random.Random(3)
    names = [None, "", "a", "B", "é", "😀", "z"]
    rows, doc_id = [], 0
    for source, size in zip(names, sizes):
        for _ in range(size):
            doc_id += 1
            text = rng.choice([None, "", "one\nline", f"é {doc_id}\n\n", "plain"])
            rows.append((doc_id * 7 % 100_003, source, rng.choice([None, "en"]), rng.choice([None, 4]), text))
    trees = []
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted(r for r in rows if r[1] == source) if source is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0])
        trees.append((members, *build([leaf(r) for r in members])))
    root, outer = build([t[1] for t in trees])
    expected = {}
    for (members, subroot, steps), above in zip(trees, outer):
        for row, own in zip(members, steps):
            received = (*row[:4], row[4].replace("\n", "")) if row[4] and row[0] % 2 else row
            folded = leaf(received)
            for before, after in own + above:
                folded = sha(before + folded + after)
            expected[row[0]] = (leaf(row), subroot, root, "".join(a + b for a, b in own + above), folded, folded == root)
    df = spark.createDataFrame([(*r, 0, "", "") for r in rows], SCHEMA).repartition(5)
    copy = F.when(F.col("doc_id") % 2 == 1, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    out = M.merkle_manifest(df, received=copy).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, "".join(r.proof).replace("*", ""), r.folded_root, r.verified) for r in out} == expected
    assert len(out) == len(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a", None, 1, "x", 0, "", "")] * 3 + [(None, "a", None, 1, t, 0, "", "") for t in ("y", "z")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = M.merkle_manifest(df).collect()
    assert len(out) == 5 and all(r.verified for r in out)
    assert {r.root for r in out} == {r.root for r in M.merkle_manifest(df.orderBy(F.desc("text"))).collect()}
    assert M.merkle_manifest(df.limit(0)).count() == 0
