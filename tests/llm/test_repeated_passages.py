"""Repeated passages against a brute-force search. All texts are made up for the tests."""

import collections
import random
import re

import pyarrow as pa
import pytest

from tillroll.llm import repeated_passages as R

SCHEMA = "doc_id long, text string, key1 int, spans string"


def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    fresh = lambda n: [word() for _ in range(n)]
    shared = fresh(60)
    rows = [" ".join([*fresh(rng.randint(0, 40)), *shared[a : a + n], *fresh(rng.randint(0, 40))]) for a, n in [(0, 60), (3, 35), (20, 34), (25, 35), (0, 36)] * 3]
    whole = " ".join(fresh(70))
    twice = fresh(40)
    rows += [whole, whole, whole.upper(), whole.replace(" ", "\t\n "), " ".join([*twice, "x", *twice]), "ha " * 50, "ha " * 34 + "ho", " ".join("ab" * 40)]
    rows += [" ".join(["u"] * 17 + ["v"] * 18 + fresh(5)), " ".join(fresh(5) + ["u"] * 30 + ["v"] * 40), " ".join(fresh(12_000)), "w" * 200_000]
    return rows + [None, "", " \n ", "one", " ".join(fresh(34))]


def brute_force(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in rows]
    seen = collections.Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("size, shard_bytes, broadcast, chunk", [(35, 1 << 24, 2_000_000, 1 << 22), (35, 20_000, 0, 500), (12, 50_000, 0, 3000)])
def test_removed_words_equal_a_full_search(spark, monkeypatch, size, shard_bytes, broadcast, chunk):
    monkeypatch.setattr(R, "BROADCAST_NUMBERS", broadcast)
    rows = texts()
    df = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(rows)], SCHEMA).repartition(3)
    out = {r.doc_id: tuple(r)[1:] for r in R.remove_repeats(df, size=size, shard_bytes=shard_bytes, chunk_bytes=chunk).collect()}
    expected = brute_force(rows, size)
    assert [out[i] for i in range(len(rows))] == expected
    assert sum(n for _, n, _ in expected) > 500


def test_empty_tables_null_ids_and_repeated_rows(spark):
    text = " ".join(map(str, range(40)))
    df = spark.createDataFrame([(None, text, 0, ""), (None, text, 0, ""), (1, "a  b", 0, "")], SCHEMA)
    assert sorted(map(tuple, R.remove_repeats(df).collect()), key=repr) == [(1, 2, 0, "a b"), (None, 40, 40, ""), (None, 40, 40, "")]
    assert R.remove_repeats(df.limit(0)).count() == 0


def test_equal_passages_share_the_symbols_within_reach():
    rng = random.Random(2)
    passage = [rng.choice("abcd") for _ in range(200)]
    found = []
    for _ in range(2):
        before = [rng.choice("abcd") for _ in range(rng.randint(5, 30))]
        words, bounds = R.hash_words(pa.array([" ".join([*before, *passage, *before])]))
        name, low, high = R.symbols(words, bounds)
        low, high = low - len(before), high - len(before)
        held = (low >= 0) & (high <= 200)
        found.append(list(zip(name[held].tolist(), low[held].tolist(), high[held].tolist())))
    assert found[0] == found[1] and 20 < len(found[0]) < 100
