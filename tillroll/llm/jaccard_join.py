"""Exact Jaccard similarity join of texts on their word shingles, through pivots and regions.

Shingle sets with the Jaccard distance form a metric space, so the triangle inequality tells
which sets can be close without comparing them:

1. Sets lie in rings around the empty set, by their size. A close pair differs little in size,
   so a set near the outer edge of its ring also enters the next one.
2. In a ring, the shingles are dealt into more slices than a close pair can have different
   shingles. At least one slice is then equal in both, and that slice is the pivot of a region
   in which both lie. Regions that touch form a cloud; close pairs never leave a cloud.
3. In a cloud, a few documents serve as pivots. Documents close to one pivot, or to pivots that are
   close to each other, belong together without being compared; in a group of near copies these are
   nearly all, the hub. Only pairs with one of the others are left. Each document belongs to the
   region of its nearest pivot and also enters every region whose pivot is at most twice the
   distance threshold farther. Regions are joined the same way again until small, then compared
   exactly.

Documents with equal sets are one point, however many they are. A cloud too large for one task is
dealt into blocks: each finds its part of the hub from the same pivots, and then the documents
outside the hub meet all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.shared import components, keep, small_side
from tillroll.llm.vectors import link
from tillroll.llm.words import hash_words, mix, shingle_sets

#: A cloud beyond so many documents or shingles is dealt into blocks of that size.
BLOCK_DOCUMENTS = 2_000
BLOCK_SHINGLES = 4_000_000
#: Regions up to this size are compared exactly without further pivots.
LEAF = 256
PIVOTS = 8
#: Regions beyond about so many documents aren't gathered in one task. They are looked for in one of
#: SAMPLE documents, and so many of them at most are treated apart.
CROWD = 200_000
SAMPLE = 100
MOST_CROWDED = 10_000
#: Documents that are compared with a block at once.
STRIPE = 1_000
#: Chance that a set leaves too many slices empty for the argument of step 2.
MISS = 1e-9


class Rings:
    """Rings of set sizes and, for each, the number of slices that step 2 needs."""

    def __init__(self, percent: int):
        self.percent = percent
        self.inner = [1]
        while self.inner[-1] < 1 << 40:
            self.inner.append(max(self.inner[-1] + 1, self.inner[-1] * 3 // 2))
        self.slices = np.array([self._slices(a, b) for a, b in zip(self.inner, self.inner[1:])])
        self.inner = np.array(self.inner)

    def _slices(self, low: int, high: int) -> int:
        """Slices so that a set of this ring fills more of them than a close pair differs in."""
        if high > 1 << 30:
            return high
        most = 2 * (high - 1) * (100 - self.percent) // (100 + self.percent)
        if not most:
            return 1
        count = most + 1
        for n in {math.ceil(low * self.percent / 100), low, (low + high) // 2, high - 1}:
            differ = min(most, n * (100 - self.percent) // self.percent)
            while differ and self._miss(n, count, differ) > math.log(MISS):
                count += max(1, count // 50)
        return count

    @staticmethod
    def _miss(n: int, count: int, filled: int) -> float:
        """Log of a bound of the chance that ``n`` shingles fill at most ``filled`` slices."""
        ways = math.lgamma(count + 1) - math.lgamma(filled + 1) - math.lgamma(count - filled + 1)
        return ways + n * math.log(filled / count)

    def differ(self, sizes: np.ndarray, ring: np.ndarray) -> np.ndarray:
        """The most slices in which a set and a close one of this ring can differ."""
        most = 2 * (self.inner[ring + 1] - 1) * (100 - self.percent) // (100 + self.percent)
        return np.minimum(most, sizes * (100 - self.percent) // self.percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.inner, sizes, side="right") - 1


def region_keys(sets: np.ndarray, bounds: np.ndarray, rings: Rings) -> tuple[np.ndarray, np.ndarray]:
    """(row, region) for every region of steps 1 and 2 that each row's shingle set lies in."""
    sizes = np.diff(bounds)
    own = rings.of(sizes)
    last = rings.of(sizes * 100 // rings.percent)
    rows, keys, step = [], [], 0
    while len(picked := np.flatnonzero((sizes > 0) & (own + step <= last))):
        ring, n = own[picked] + step, sizes[picked]
        row = np.repeat(picked, n)
        at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + bounds[row]
        shingle = sets[at]
        count = np.repeat(rings.slices[ring], n).astype(np.uint64)
        slot = ((shingle >> np.uint64(32)) * count) >> np.uint64(32)
        new = np.ones(len(row), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (row[1:] != row[:-1])
        begin = np.flatnonzero(new)
        if len(begin):
            tag = slot[begin] * np.uint64(64) + np.repeat(ring, n)[begin].astype(np.uint64)
            key = mix(np.add.reduceat(mix(shingle), begin) + mix(tag))
            keys.append((key & ~np.uint64(1)) | (tag & np.uint64(1)))  # the last bit tells a row's rings apart
            rows.append(row[begin])
        step += 1
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(rows), np.concatenate(keys)


def _regions(batches: Iterator[pa.RecordBatch], words: int, rings: Rings) -> Iterator[pa.RecordBatch]:
    """Size, digest and regions of each document; equal sets of a task list their regions once."""
    seen = set()
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            sets, bounds = shingle_sets(*hash_words(part.column(1)), words)
            sizes = np.diff(bounds)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
            d1, d2 = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
            fresh = np.zeros(len(sizes), bool)
            ids = part.column(0).is_valid().to_numpy(zero_copy_only=False)
            for i, key in enumerate(zip(d1.tolist(), d2.tolist(), sizes.tolist())):
                if ids[i] and key[2] and key not in seen:
                    seen.add(key)
                    fresh[i] = True
            rows, keys = region_keys(sets, bounds, rings)
            rows, keys = rows[fresh[rows]], keys[fresh[rows]]
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(sizes) + 1)).astype(np.int32)
            odd = (keys & np.uint64(1)).astype(bool)
            own = rings.of(np.maximum(sizes, 1))
            equal = []
            for bit in (0, 1):
                filled = np.bincount(rows[odd == bool(bit)], minlength=len(sizes))
                equal.append(pa.array(np.maximum(filled - rings.differ(sizes, own + (own % 2 != bit)), 1)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), pa.array(d1), pa.array(d2), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order].view(np.int64))), *equal],
                names=["id", "n", "d1", "d2", "regions", "equal0", "equal1"],
            )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            sets, bounds = shingle_sets(*hash_words(part.column(2)), words)
            values = pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), values], names=["cloud", "id", "shingles"])


class Cloud:
    """The documents of one task, joined by step 3; ``root`` maps each to its linked group."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], dtype=np.float64)
        self.root = np.arange(len(sets))
        values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = (count > 1)[column]  # a shingle of one document adds to no intersection
        number = np.cumsum(count > 1) - 1
        column = number[column][common]
        order = np.argsort(column, kind="stable")
        self.row = np.repeat(np.arange(len(sets)), self.sizes.astype(np.int64))[common][order]
        self.column = column[order]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sizes of the intersections of all ``left`` with all ``right`` documents."""
        out = np.zeros((len(left), len(right)), np.float32)
        columns = int(self.column[-1]) + 1 if len(self.column) else 0
        width = min(columns, max(256, (4 << 20) // max(len(left), len(right))))
        places = []
        for rows in (left, right):
            place = np.full(len(self.sizes), -1)
            place[rows] = np.arange(len(rows))
            places.append(place)
        for start in range(0, columns, max(width, 1)):
            low, high = np.searchsorted(self.column, [start, start + width])
            sides = []
            for rows, place in zip((left, right), places):
                at = place[self.row[low:high]]
                dense = np.zeros((len(rows), width), np.float32)
                dense[at[at >= 0], self.column[low:high][at >= 0] - start] = 1
                sides.append(dense)
            out += sides[0] @ sides[1].T
        return out

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link every close pair of a ``left`` with a ``right`` document."""
        for low in range(0, len(left), STRIPE):
            part = left[low : low + STRIPE]
            both = self.overlaps(part, right).astype(np.float64)
            a, b = np.nonzero(100 * both >= self.percent * (self.sizes[part][:, None] + self.sizes[right][None, :] - both))
            link(self.root, part[a], right[b])
        self._settle()

    def _settle(self) -> None:
        while (self.root[self.root] != self.root).any():
            self.root = self.root[self.root]

    def hub(self, rows: np.ndarray) -> np.ndarray:
        """Marks the members of the largest linked group among ``rows``."""
        groups, place, count = np.unique(self.root[rows], return_inverse=True, return_counts=True)
        return place == count.argmax()

    def join(self, rows: np.ndarray) -> None:
        if len(rows) <= LEAF:
            return self.compare(rows, rows)
        pivots = rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)]
        both = self.overlaps(rows, pivots).astype(np.float64)
        union = self.sizes[rows][:, None] + self.sizes[pivots][None, :] - both
        a, b = np.nonzero(100 * both >= self.percent * union)
        link(self.root, rows[a], pivots[b])
        self._settle()
        outside = rows[~self.hub(rows)]
        distance = 1 - both / union
        nearest = distance.argmin(axis=1)
        reach = distance.min(axis=1) + 2 * (1 - self.percent / 100) + 1e-6
        regions = [rows[distance[:, p] <= reach] for p in range(PIVOTS) if (nearest == p).any()]
        if sum(len(r) ** 2 for r in regions) >= len(rows) * len(outside):
            return self.compare(outside, rows)
        for region in regions:
            self.join(region)


def _read_cloud(group: pd.DataFrame, percent: int) -> tuple[Cloud, np.ndarray]:
    return Cloud([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent), group["id"].to_numpy()


def _links(cloud: Cloud, ids: np.ndarray) -> pd.DataFrame:
    linked = cloud.root != np.arange(len(ids))
    return pd.DataFrame({"id": ids[linked], "other": ids[cloud.root[linked]]})


def _join_cloud(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    cloud, ids = _read_cloud(group.sort_values("id", ignore_index=True), percent)
    cloud.join(np.arange(len(ids)))
    return _links(cloud, ids)


def _find_hub(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A block's documents, each with the pivot that stands for the hub or, outside it, with none.

    All blocks of a cloud hold the same pivots and so agree on the hub's.
    """
    group = group.sort_values(["pivot", "id"], ascending=[False, True], ignore_index=True)
    cloud, ids = _read_cloud(group, percent)
    pivots = np.arange(int(group["pivot"].sum()))
    cloud.compare(pivots, pivots)
    hub = pivots[cloud.hub(pivots)]
    rest = np.arange(len(pivots), len(ids))
    both = cloud.overlaps(rest, hub).astype(np.float64)
    close = (100 * both >= percent * (cloud.sizes[rest][:, None] + cloud.sizes[hub][None, :] - both)).any(axis=1)
    other = pd.Series(ids[hub[0]], range(len(rest)), "Int64").where(close)
    return pd.DataFrame({"cloud": group["cloud"].iloc[0], "id": ids[rest], "other": other})


def _join_outside(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between documents outside the hub and a block of the whole cloud."""
    group = group.sort_values("outside", ascending=False, ignore_index=True)
    cloud, ids = _read_cloud(group, percent)
    count = int(group["outside"].sum())
    cloud.compare(np.arange(count), np.arange(len(ids)))
    return _links(cloud, ids)


def _join_large_clouds(sets: DataFrame, percent: int) -> DataFrame:
    """Links of clouds that are dealt into several ``blocks``; ``sets`` holds their documents."""
    shape = "cloud long, id long, other long"
    sets = keep(sets.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "large-clouds")
    place = F.row_number().over(W.partitionBy("cloud").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    picked = small_side(keep(sets.select("cloud", "id", place.alias("place")).where(F.col("place") <= PIVOTS).drop("place"), "pivots"))
    every = lambda df, blocks: df.withColumn("own", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)))
    pivots = every(sets.join(picked, ["cloud", "id"]).drop("own"), "blocks").withColumn("pivot", F.lit(True))
    found = sets.withColumn("pivot", F.lit(False)).unionByName(pivots).select("cloud", "own", "id", "shingles", "pivot")
    found = keep(found.groupBy("cloud", "own").applyInPandas(lambda g: _find_hub(g, percent), shape), "hubs")
    outside = found.where("other IS NULL").select("cloud", "id")
    counts = small_side(outside.groupBy("cloud").agg(F.count("*").alias("n")))
    sized = sets.join(counts, "cloud").withColumn("parts", F.ceil(F.col("n") * F.col("blocks") / F.col("documents")).cast("int"))
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")).cast("int")
    others = every(sized.join(outside, ["cloud", "id"]).withColumn("part", part).drop("own"), "blocks").withColumn("outside", F.lit(True))
    members = sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("outside", F.lit(False))
    meeting = members.unionByName(others).select("cloud", "own", "part", "id", "shingles", "outside")
    links = meeting.groupBy("cloud", "own", "part").applyInPandas(lambda g: _join_outside(g, percent), "id long, other long")
    return found.where("other IS NOT NULL AND id != other").select("id", "other").unionByName(links.where("id != other"))


def _crowded(sample: DataFrame, crowd: int) -> list[int]:
    """Regions that hold more than about ``crowd`` documents, found in a ``sample`` of their entries.

    Which regions are named here changes how the work is dealt out, never the result.
    """
    seen = sample.groupBy("region").agg(F.count("*").alias("n")).where(F.col("n") >= max(2, crowd // SAMPLE))
    return [row.region for row in seen.orderBy(F.desc("n"), "region").limit(MOST_CROWDED).collect()]


def _apart(entries: DataFrame, crowded: list[int]) -> tuple[DataFrame, DataFrame]:
    """Entries of crowded regions, and all others."""
    named = F.broadcast(entries.sparkSession.createDataFrame([(r,) for r in crowded], "region long"))
    return entries.join(named, "region", "left_semi"), entries.join(named, "region", "left_anti")


def _with_members(entries: DataFrame, crowded: list[int]) -> DataFrame:
    """Entries of regions with several ``members``. Crowded regions aren't counted but rank before all others."""
    count = lambda df: df.withColumn("members", F.count("*").over(W.partitionBy("region"))).where("members > 1")
    if not crowded:
        return count(entries)
    many, few = _apart(entries, crowded)
    return count(few).unionByName(many.withColumn("members", F.lit(1 << 62)))


def _with_first(entries: DataFrame, crowded: list[int]) -> DataFrame:
    """Entries with the smallest id of their region."""
    first = lambda df: df.withColumn("first", F.min("id").over(W.partitionBy("region")))
    if not crowded:
        return first(entries)
    many, few = _apart(entries, crowded)
    return first(few).unionByName(many.join(F.broadcast(many.groupBy("region").agg(F.min("id").alias("first"))), "region"))


def jaccard_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
    block_documents: int = BLOCK_DOCUMENTS, block_shingles: int = BLOCK_SHINGLES, crowd: int = CROWD,
) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` per cent.

    Returns (id_col, n_shingles, component_id) with one row per input row: the size of the
    document's set of distinct ``words``-word shingles and the smallest id it reaches through
    links. A text of fewer words has its whole sequence as its only shingle. Null, empty and
    blank texts have no shingles and link with nothing; rows with a null id take no part and have
    a null component. Repeated rows are kept, each with its component. Other columns are ignored.
    """
    rings = Rings(percent)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = keep(
        docs.mapInArrow(lambda it: _regions(it, words, rings), "id long, n long, d1 long, d2 long, regions array<long>, equal0 long, equal1 long"),
        "profiles",
    )
    digest = ["n", "d1", "d2"]
    copies = keep(profiles.where("n > 0 and id is not null").groupBy(*digest).agg(F.min("id").alias("rep"), F.max("id").alias("most")).where("rep < most").drop("most"), "copies")
    ring = W.partitionBy("id", "odd")
    listed = profiles.select("id", F.explode("regions").alias("region"))
    crowded = _crowded(profiles.sample(1 / SAMPLE, 5).select(F.explode("regions").alias("region")), crowd)
    shared = _with_members(listed, crowded)
    # A close pair has at least ``equal`` regions in common. So a set that shares fewer has no
    # partner, and each side can leave out nearly half of them: those with most members, which
    # hold passages that many documents quote.
    shared = keep(shared, "shared-regions")
    equal = profiles.where(F.size("regions") > 0).groupBy("id").agg(F.min("equal0").alias("equal0"), F.min("equal1").alias("equal1"))
    odd = F.col("region").bitwiseAND(F.lit(1))
    shared = (
        shared.join(equal, "id").withColumn("odd", odd).withColumn("equal", F.when(F.col("odd") == 1, F.col("equal1")).otherwise(F.col("equal0")))
        .withColumn("shared", F.count("*").over(ring)).where(F.col("shared") >= F.col("equal"))
        .select("id", "odd", "equal", "region")
    )
    shared = (
        _with_members(shared, crowded).withColumn("shared", F.count("*").over(ring)).where(F.col("shared") >= F.col("equal"))
        .withColumn("rank", F.row_number().over(ring.orderBy(F.desc("members"), "region")))
    )
    shared = shared.where(F.col("rank") > F.floor((F.col("equal") - 1) / 2)).select("id", "region")
    stars = keep(_with_first(shared, crowded).where("id != first").select("id", "first").distinct(), "stars")
    to_rep = small_side(copies)
    reps = small_side(keep(profiles.join(to_rep, digest).where("id != rep").groupBy("id").agg(F.min("rep").alias("rep")), "representatives"))
    stars = (
        stars.join(reps, "id", "left").select(F.coalesce("rep", "id").alias("a"), F.col("first").alias("id"))
        .join(reps, "id", "left").select("a", F.coalesce("rep", "id").alias("b"))
    )
    clouds = components(stars)
    members = keep(clouds.select(F.col("component").alias("cloud"), "id").union(clouds.select("component", "component").distinct()), "members")
    sizes = keep(
        profiles.where("n > 0").select("id", "n").join(small_side(members), "id").groupBy("cloud")
        .agg(F.greatest(F.ceil(F.count("*") / block_documents), F.ceil(F.sum("n") / block_shingles)).cast("int").alias("blocks"), F.count("*").alias("documents")),
        "cloud-sizes",
    )
    member = small_side(members)
    sets = docs.join(member, "id").select("cloud", "id", "text").mapInArrow(
        lambda it: _sets(it, words), "cloud long, id long, shingles binary"
    )
    sets = sets.join(sizes, "cloud")
    links = sets.where("blocks = 1").select("cloud", "id", "shingles").groupBy("cloud").applyInPandas(lambda g: _join_cloud(g, percent), "id long, other long")
    if not sizes.where("blocks > 1").isEmpty():
        links = links.unionByName(_join_large_clouds(sets.where("blocks > 1"), percent))
    groups = small_side(keep(components(links).withColumnRenamed("id", "rep"), "groups"))
    return (
        profiles.select("id", *digest).join(to_rep, digest, "left")
        .withColumn("rep", F.coalesce("rep", "id")).join(groups, "rep", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "rep").alias("component_id"))
    )
