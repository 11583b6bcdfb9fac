"""The training-data operators against brute force, exact round trips and held-out accuracy.

All texts, pages, vectors and personal data here are made up for the tests.
"""

import collections
import hashlib
import io
import math
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from tillroll.llm import jaccard_join
from tillroll.llm import personal_data as P
from tillroll.llm import queries
from tillroll.llm import warc_bundles as Z
from tillroll.llm.curriculum import mix_sources
from tillroll.llm.jaccard_join import Cloud, jaccard_groups
from tillroll.llm.language_id import DIMENSIONS, Profiles, identify_language, learn_profiles, letter_numbers, triple_vectors, triples
from tillroll.llm.language_model import fit, key_bytes, keys_from, language_model_scores, pair_key, pair_log10, tokens
from tillroll.llm.lattice_dedup import TABLES, cell_keys, close_points, near_vectors
from tillroll.llm.packing import pack_documents
from tillroll.llm.shared import components
from tillroll.llm.slot_shards import balance, rebalance, shard_records
from tillroll.llm.topk_search import top_products

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int"


def documents():
    """Near copies of a few texts, odd texts, and a source with a third of all rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(300)]
    rows = []
    for i in range(150):
        base = random.Random(i % 12).choices(words, k=90)
        for _ in range(rng.choice([0, 0, 1, 3, 8])):
            base[rng.randrange(90)] = rng.choice(words)
        rows.append((i, " ".join(base), "xx", "hot" if i % 3 else f"s{i % 5}", "clash", 1))
    odd = [None, "", " \n", "one", "One", "two words", "é 😀", "x" * 70_000, "word " * 9_000]
    rows += [(200 + i, text, None, None, None, None) for i, text in enumerate(odd)]
    return rows + [rows[0], (None, "no id", "xx", "hot", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def brute_groups(rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            w = (text or "").encode().lower().split()
            sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("words, percent, block", [(3, 90, 2000), (5, 80, 4)])
def test_similar_texts_form_the_same_groups_as_all_pairs(docs, words, percent, block):
    out = jaccard_groups(docs, words=words, percent=percent, block_documents=block).collect()
    assert len(out) == len(documents())
    expected = brute_groups(documents(), words, percent)
    assert len({c for _, c in expected.values()}) < len(expected) - 20
    assert {r[0]: (r[1], r[2]) for r in out if r[0] is not None} == expected
    assert [r[2] for r in out if r[0] is None] == [None]


@pytest.mark.parametrize("n", [1, 2, 20, 400])
def test_clouds_of_any_size_equal_all_pairs(n):
    rng = np.random.default_rng(n)
    base = rng.integers(0, 1 << 60, 200, dtype=np.uint64)
    sets = [np.unique(np.append(rng.choice(base, 180, replace=False), rng.integers(0, 1 << 60, i % 30, dtype=np.uint64))) for i in range(n)]
    cloud = Cloud(sets, 80)
    cloud.join(np.arange(n))
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if root[i] != root[j] and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert cloud.root.tolist() == root


def test_a_cloud_of_many_blocks_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    rows = []
    for i in range(420):  # most lie near the base, the others up to a third away from it and from each other
        text = list(base)
        for at in rng.sample(range(120), 1 if i % 3 else rng.randint(3, 9)):
            text[at] = word()
        rows.append((i, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_groups(rows, 3, 80)
    assert 2 < len({c for _, c in expected.values()}) < 200
    monkeypatch.setattr(jaccard_join, "SAMPLE", 1)
    for block, crowd in ((50, 200_000), (2000, 100), (2000, 2)):
        out = jaccard_groups(df, words=3, percent=80, block_documents=block, crowd=crowd).collect()
        assert {r[0]: (r[1], r[2]) for r in out} == expected


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 64))
    x[100:200] = x[0] + 0.15 * rng.standard_normal((100, 64))
    x[200:210] = x[1]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [1.0] * 3]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")


def test_top_products_equal_a_full_search(spark):
    x, df = vectors(spark)
    whole = np.vstack([np.floor(1024 * x), np.zeros(64)]).astype(np.int64)
    ids = [*range(300), 1002]
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[j]), i) for j, i in enumerate(ids) if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_products(df, F.col("vec_id").between(0, 299) & (F.col("vec_id") % 20 == 0)).collect())) == expected
    again = top_products(df.unionByName(df.where("vec_id = 7")).unionByName(df).unionByName(df), F.col("vec_id") == 0)
    assert [tuple(r) for r in again.orderBy("rank").collect()] == expected[:10]
    few = df.where("vec_id < 4")
    assert top_products(few, F.col("vec_id") == 0).count() == 3
    assert top_products(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("block", [2000, 30])
def test_near_vectors_equal_all_pairs(spark, block):
    x, df = vectors(spark)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    out = {r.vec_id: r for r in near_vectors(df, block=block).collect()}
    links = close.sum(axis=1) - 1
    found = sum(out[i].n_links for i in range(300))
    assert 0.9 * links.sum() <= found <= links.sum()
    assert all(out[i].n_links <= links[i] for i in range(300))
    assert {out[i].component_id for i in range(200, 210)} == {1} and not out[205].kept
    assert all(out[i].n_links == 0 and out[i].component_id == i and out[i].kept for i in range(1000, 1006))


def test_close_points_lie_on_the_lattice():
    x = np.random.default_rng(1).uniform(-2, 2, (200, 8))
    points, distances = close_points(x)
    whole, half = points[:, :2], points[:, 2:] - 0.5
    for part in (whole, half):
        assert (part == np.rint(part)).all() and (part.sum(axis=2) % 2 == 0).all()
    assert distances == pytest.approx(((x[:, None] - points) ** 2).sum(axis=2))
    assert distances.min(axis=1).max() <= 1  # no point lies farther from this lattice
    assert (points[:, 0] != points[:, 1]).any(axis=1).all() and (distances[:, 0] <= distances[:, 1]).all()


def test_near_vectors_meet_and_others_hardly_do():
    rng = np.random.default_rng(2)
    x, y = rng.standard_normal((2, 3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cosine = rng.uniform(0.9, 0.92, (3000, 1))
    keys = [cell_keys(v, TABLES) for v in (x, cosine * x + np.sqrt(1 - cosine**2) * y)]
    met = (keys[0][:, :, :1] == keys[1]).any(axis=(1, 2)) | (keys[1][:, :, :1] == keys[0]).any(axis=(1, 2))
    assert met.mean() >= 0.92
    homes, count = np.unique(keys[0][:, :, 0], return_counts=True)
    at = np.minimum(np.searchsorted(homes, keys[0].ravel()), len(homes) - 1)
    strangers = count[at][homes[at] == keys[0].ravel()].sum() - keys[0][:, :, 0].size
    assert strangers / 3000**2 < 1e-4


def test_personal_data_is_found_at_its_place_and_redacted(spark):
    text = "😀 mail a@b.com_x@y.zz or 1.2.3.4 not 999.1.1.1, card 4111 1111 1111 1111, call +1 (555) 123-4567."
    rows = [(1, text), (2, None), (3, ""), (4, "y" * 50_000 + " 1.2"), (1, text), (None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    silent = P.Detector([], [], math.inf)
    out = P.find_personal_data(df, silent).collect()
    first = next(r for r in out if r.doc_id == 1)
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 1, 1, 1)
    for item in first.spans.split(","):
        kind, start, end = item.split(":")
        assert text[int(start) : int(end)] in {"a@b.com", "_x@y.zz", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 123-4567"}
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert len(out) == 6 and all(r.spans == "" for r in out if r.doc_id != 1)
    clean = {r.doc_id: r.text for r in P.redact(df, silent).collect()}
    assert clean[1] == "😀 mail [EMAIL][EMAIL] or [IP] not 999.1.1.1, card [CARD], call [PHONE]."
    assert clean[2] is None and clean[3] == ""


def test_trees_add_spans_that_look_like_confirmed_ones(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        number = f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        rows.append((i, f"phone +1 {number} today, order {rng.randint(10**7, 10**8)} came"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    detector = P.train_detector(df)
    assert detector.trees and detector.threshold < math.inf
    spans = [r.spans for r in P.find_personal_data(df, detector).collect()]
    assert all(s.startswith("phone:") for s in spans) and sum("other" in s for s in spans) < 20
    assert not P.train_detector(df.limit(0)).trees


def test_detector_learns_from_examples_behind_many_others(spark):
    # Made up: plain order numbers first, addresses only in the last texts.
    numbers = [(i, " and ".join(f"order {7_000_000 + 50 * i + n} left" for n in range(50))) for i in range(420)]
    mails = [(1000 + i, f"write to name{i}@host{i}.example.com today") for i in range(40)]
    docs = spark.createDataFrame(numbers + mails, "doc_id long, text string").coalesce(1)
    assert P.train_detector(docs).trees


def test_trees_add_forms_that_the_rules_miss(spark):
    rng = random.Random(9)  # all numbers and addresses are made up for the test
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows = [(i, f"call +1 {number()} or write to n{i}@mail{i % 7}.example.com about order {rng.randint(10**7, 10**9)} of {rng.randint(1990, 2030)}-10-{i % 19 + 10}") for i in range(600)]
    detector = P.train_detector(spark.createDataFrame(rows, "doc_id long, text string"))
    missed = ["(555) 123-4567", "jane (at) example (dot) com", "joe[at]example[dot]org"]
    texts = [f"you can call {missed[0]} now", f"write to {missed[1]}. Thanks", f"ask {missed[2]} first", "we sent order 48151623 on 2024-10-12", "thanks @jane.doe for all"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in P.redact(df, detector).collect()}
    assert [clean[i] for i in range(5)] == ["you can call [OTHER] now", "write to [OTHER]. Thanks", "ask [OTHER] first", *texts[3:]]


def test_pages_come_back_from_their_archives(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a.example/ü\r\nx", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page), (6, "u", "x" * 3_000_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = Z.write_archives(df, f"{tmp_path}/a")
    out = {r.page_id: r for r in Z.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(out) == 7 and out[2].html == page and out[5].html == "" and len(out[6].html) == 3_000_000
    for i in (1, None):
        assert (out[i].record_type, out[i].refers_to, out[i].payload_bytes) == ("revisit", 2, len(page.encode()))
    assert out[3].record_type == out[4].record_type == "response"
    assert out[1].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    one = Z.read_archives(spark, f"{tmp_path}/a", index.where("page_id = 2")).collect()
    assert [r.page_id for r in one] == [2]
    name = index.where("page_id = 6").first().bundle
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO((tmp_path / "a/bundles" / name).read_bytes()), read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")


def test_shards_are_even_and_numbered_without_gaps(docs, nothing):
    out = shard_records(docs.where("doc_id < 200"), 4).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in out:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 1200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_records(docs).count() == len(documents()) and shard_records(nothing).count() == 0


def test_another_shard_moves_few_slots():
    rng = random.Random(1)
    loads = [(slot, 1, rng.randint(1, 100)) for slot in range(1000)]
    size = {slot: load for slot, _, load in loads}
    before = balance(loads, 8)
    after = rebalance(before, loads, 9)
    weight = collections.Counter()
    for slot, shard in after.items():
        weight[shard] += size[slot]
    assert len(weight) == 9 and max(weight.values()) - min(weight.values()) <= 100
    moved = sum(size[s] for s in before if before[s] != after[s])
    assert moved < 1.2 * sum(size.values()) / 9
    assert set(rebalance(after, loads, 7).values()) == set(range(7))


def test_languages_of_held_out_texts(spark, docs):
    rng = random.Random(8)
    syllables = {"aa": ["the", "ing", "er", "ou"], "bb": ["ein", "sch", "ü", "ung"], "cc": ["que", "é", "aux", "oi"]}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(20)), lang) for i in range(60) for lang, s in syllables.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(df.where("doc_id % 2 = 0"))
    found = identify_language(df.where("doc_id % 2 = 1").withColumn("doc_id", F.concat("lang", F.col("doc_id"))), profiles).collect()
    assert all(r.doc_id.startswith(r.lang_pred) and 0 < r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in identify_language(docs, profiles).collect()}
    assert [odd[i] for i in (200, 201, 202)] == ["und"] * 3 and odd[203] != "und"
    assert {r.lang_pred for r in identify_language(docs, learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_scores_follow_from_bundled_vectors(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices(letters, k=4)) for _ in range(30)), lang) for i in range(8) for lang, letters in (("aa", "abcdeé"), ("bb", "cdefgü"), ("cc", "xyzabc"))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    letters = letter_numbers()
    bundle = lambda text: triple_vectors(triples(text, letters)).sum(axis=0, dtype=np.int64)
    prototypes = {lang: sum(bundle(t) for _, t, l in rows if l == lang) for lang in ("aa", "bb", "cc")}
    found = identify_language(df.withColumn("doc_id", F.col("text")), learn_profiles(df)).collect()
    for r in found:
        own = bundle(r.doc_id)
        cosine = {lang: float(own @ p / np.linalg.norm(own) / np.linalg.norm(p)) for lang, p in prototypes.items()}
        assert r.lang_pred == max(cosine, key=cosine.get) and r.score == pytest.approx(cosine[r.lang_pred], abs=0.1)


def test_many_languages_take_little_memory():
    languages = [f"l{i}" for i in range(200)]
    known = np.arange(0, 40_000, 2)
    profiles = Profiles(known, languages, np.random.default_rng(1).standard_normal((200, DIMENSIONS)))
    assert profiles.products.nbytes <= 20_000 * 200 * 4
    assert (profiles.of(np.array([2, 3, 39_998, 2_000_000]))[[1, 3]] == 0).all()
    assert (profiles.of(np.array([2]))[0] == profiles.products[1]).all()


def test_packing_places_every_word_once_without_conflicts(docs, nothing):
    out = pack_documents(docs, capacity=256).collect()
    words = collections.Counter()
    for i, text, *_ in documents():
        words[i] += len((text or "").encode().split())
    packed, bins = collections.Counter(), collections.defaultdict(list)
    for r in out:
        packed[r.doc_id] += r.words
        if r.bin is not None:
            bins[r.bin].append(r)
    assert +packed == +words and set(packed) == set(words)
    texts = {i: t for i, t, *_ in documents()}
    for held in bins.values():
        held.sort(key=lambda r: r.offset)
        assert all(a.offset + a.words == b.offset for a, b in zip(held, held[1:])) and held[-1].offset + held[-1].words <= 256
        assert len({texts[r.doc_id] for r in held}) == len(held)
    assert pack_documents(nothing).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for group in range(2):
        base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(100)]
        for i in range(10):
            text = " ".join([*base[:-1], f"end{i}"])
            rows.append((None if i == 9 else 10 * group + i, text.upper() if i % 2 else text, f"s{group}{i}", i))
    spark.createDataFrame(rows, "doc_id long, text string, source string, component_id int").write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.packed_documents(spark, str(tmp_path)).collect()
    held = collections.Counter((r.bin, r.doc_id // 10) for r in out if r.doc_id is not None)
    assert len(out) == 20 and sum(r.words for r in out) == 2000
    assert max(held.values()) == 1 and len({r.bin for r in out}) == 10


def test_mix_meets_targets_and_orders_by_time(docs, nothing):
    out = mix_sources(docs).collect()
    source = {i: s for i, _, _, s, *_ in documents()}
    taken, target = collections.Counter(), {}
    for r in out:
        assert r.taken == r.size * r.copies <= 2 * r.size and len(r.positions) == r.copies
        assert all(0 <= p <= 1 for p in r.positions)
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(out) == len(documents())
    assert all(abs(taken[s] - target[s]) <= 4500 if s is None else abs(taken[s] - target[s]) <= 46 for s in target)
    total = sum(r.size for r in out)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert sorted(map(tuple, out), key=repr) == sorted(map(tuple, mix_sources(docs).collect()), key=repr)
    assert mix_sources(nothing).count() == 0


def test_word_pair_model_is_a_distribution_and_beats_single_words(spark, docs, nothing):
    model = fit(docs.where("doc_id < 100"), shard_bytes=5_000)
    words = sorted({w for i, t, *_ in documents() if i is not None and i < 100 for w in t.split()})
    from tillroll.llm.language_model import END, HALF
    from tillroll.llm.words import hash_words

    hashes, _ = hash_words(pa.array(words))
    after = np.unique(pair_key(np.full(len(words) + 1, hashes[0] >> HALF), np.append(hashes, END) >> HALF))
    unknown = pair_key(hashes[:1] >> HALF, np.array([12345], np.uint64))
    total = (10 ** pair_log10(model, {}, after)).sum() + 10 ** pair_log10(model, {}, unknown)[0]
    assert total == pytest.approx(1, abs=1e-9)
    out = language_model_scores(docs, F.col("doc_id") >= 100).collect()
    counts = collections.Counter(w for i, t, *_ in documents() if i is None or i < 100 for w in [*t.encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    held = [r for r in out if r.held_out and r.doc_id < 200]
    texts = {i: t or "" for i, t, *_ in documents()}
    for r in out:
        tokens = [*texts[r.doc_id].encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model_scores(nothing, F.lit(False)).count() == 0
    assert all(math.isfinite(r.score) for r in language_model_scores(docs, F.lit(True)).collect())


def test_many_shards_need_few_open_files_and_score_alike(spark, docs):
    import resource

    learned = docs.where("doc_id < 100")
    one, many = fit(learned), fit(learned, shard_bytes=40)
    assert one.shards == 1 and many.shards > 600
    pairs = np.unique(tokens(pa.array([t for _, t, *_ in documents()[:130]]))[1])
    before, most = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (256, most))
    try:
        assert pair_log10(many, {}, pairs).tolist() == pair_log10(one, {}, pairs).tolist()
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, (before, most))


def test_sorted_keys_come_back_from_their_bytes():
    keys = np.array([0, 1, 255, 256, 1 << 40, (1 << 63) + 5, (1 << 64) - 1], np.uint64)
    for part in (keys, keys[3:4], keys[:0]):
        assert keys_from(key_bytes(part)).tolist() == part.tolist()


def test_similar_texts_of_an_empty_table(nothing):
    assert jaccard_groups(nothing).count() == 0
