"""Operators against plain versions of themselves in a few lines. All texts and numbers are made up."""

import collections
import hashlib
import math
import random
import re

import pytest

from tillroll.llm import personal_data as P
from tillroll.llm import warc_bundles as Z
from tillroll.llm.curriculum import mix_sources
from tillroll.llm.packing import Bins

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_equals_a_plain_search(spark):
    rng = random.Random(21)
    parts = ["a@b.co", "x@y", "é@é.de", "4111 1111-1111 1111", "4111111111111112", "1.2.3.4", "300.1.1.1", "+1 (555) 123-4567", "+12", "\n", " ", ".", "-", "7", "😀", "@", "w@w.w.w"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in P.find_personal_data(df, P.Detector([], [], math.inf)).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text) if valid(kind, m.group())]
        listed, counts = ",".join(s for _, _, s in sorted(spans)), collections.Counter(n for _, n, _ in spans)
        assert [found[i][f"n_{kind}"] for kind in PATTERNS] == [counts[n] for n in range(4)]
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and found[i].spans == listed


def test_archives_equal_a_plain_account_of_the_pages(spark, tmp_path):
    rng = random.Random(4)
    payloads = [rng.choice("abcé") * rng.choice([0, 10, 499, 500, 999, 1000, 1001, 5000]) for _ in range(40)]
    pages = [(i, f"http://example.com/{i}", rng.choice(payloads)) for i in rng.sample(range(10_000), 300)]
    Z.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), f"{tmp_path}/a")
    last = {}
    for i, _, html in pages:
        last[html] = max(i, last.get(html, i))
    expected = set()
    for i, _, html in pages:
        data = html.encode()
        again = len(data) >= 1000 and last[html] != i
        expected.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[html] if again else None, None if again else html))
    out = Z.read_archives(spark, f"{tmp_path}/a").collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in out} == expected and len(out) == 300


def test_every_item_goes_to_the_tightest_bin_it_may_enter():
    rng = random.Random(7)
    bins, held = Bins(100), []
    for _ in range(1500):
        size, source, cluster = rng.randint(1, 60), 1 << rng.randrange(6), rng.choice([0, 0, 1 << rng.randrange(9)])
        open_ = [100 - used for used, sources, clusters in held if 100 - used >= size and not sources & source and not clusters & cluster]
        at, offset = bins.place(size, source, cluster)
        if open_:
            assert 100 - offset == min(open_) and held[at][0] == offset
            held[at] = (offset + size, held[at][1] | source, held[at][2] | cluster)
        else:
            assert (at, offset) == (len(held), 0)
            held.append((size, source, cluster))


def test_each_source_gets_its_target(spark):
    sizes = {None: 900, "a": 10, "b": 400, "é": 30, "z": 5000, "": 60}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate((s, 10) for s, total in sizes.items() for _ in range(total // 10))]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    share, target = 1.5 * sum(sizes.values()), {}
    while True:  # sources that cannot take their share are set to their limit, and the others share the rest
        left = share - sum(target.values())
        free = [s for s in names if s not in target]
        over = [s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * sizes[s]]
        if not over:
            target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in over}
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    taken = collections.Counter()
    for r in out:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert len(out) == len(rows) and all(abs(taken[s] - target[s]) <= 10 for s in names)
