"""Near-duplicate vectors through lattice hashing.

Unit vectors are projected onto sixteen random directions at a time, and each half of these is decoded
to the closest point of the E8 lattice, the densest packing in eight dimensions. The two points name
the cell in which a vector is at home. Near vectors often share a cell or lie in neighbouring ones, so
each vector also visits the cells that are next closest to it. Each of many tables uses its own
directions. Vectors that meet in a cell in which one of them is at home are compared exactly.

Cells are fine: two unrelated vectors meet about once in 20,000 cases, over all tables. Most cells
hold one vector and are dropped before any vector is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import components, keep, small_side
from tillroll.llm.vectors import link, matrix, usable
from tillroll.llm.words import mix

#: Cells beyond so many vectors are compared in pairs of blocks of that size.
BLOCK = 2_000
#: Smaller cells are compared so many vectors at a time, and up to FEW vectors without a matrix.
BATCH = 20_000
FEW = 16
#: Length of a unit vector in lattice units. The larger, the finer the cells.
SCALE = 5.0
TABLES = 20
#: Cells that a vector enters in each table, its own one first.
PROBES = 5


def close_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four lattice points close to each row of eight numbers, and their squared distances.

    The lattice has two halves: whole numbers with an even sum, and the same moved by one half. From
    each come the closest point and one of the next. A sum is made even by rounding the number that
    is nearest to the middle the other way.
    """
    points, distances, rows = [], [], np.arange(len(x))
    for half in (0.0, 0.5):
        point = np.rint(x - half)
        error = x - half - point
        extra = 1 - 2 * np.abs(error)  # what rounding a number the other way adds
        first, second = np.argsort(extra, axis=1)[:, :2].T
        odd = point.sum(axis=1) % 2 != 0
        for turned in ((odd, np.zeros(len(x), bool)), (~odd, np.ones(len(x), bool))):
            near, distance = point.copy(), (error**2).sum(axis=1)
            for at, which in zip((first, second), turned):
                near[rows, at] += np.where(which, np.where(error[rows, at] >= 0, 1, -1), 0)
                distance = distance + np.where(which, extra[rows, at], 0)
            points.append(near + half)
            distances.append(distance)
    return np.stack(points, axis=1), np.stack(distances, axis=1)


@cache
def directions(size: int, tables: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sixteen directions at right angles for each table, and the numbers that name its points."""
    rng = np.random.default_rng(8)
    odd = lambda: rng.integers(1, 1 << 62, (2, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return [(np.linalg.qr(rng.standard_normal((size, size)))[0][:, :16], odd()) for _ in range(tables)]


def cell_keys(units: np.ndarray, tables: int, probes: int = PROBES) -> np.ndarray:
    """The cells that each unit vector enters, shape (rows, tables, probes), its own one first."""
    keys = np.empty((len(units), tables, probes), np.int64)
    for table, (turn, places) in enumerate(directions(units.shape[1], tables)):
        names, distances = [], []
        for i in (0, 1):
            points, distance = close_points(units @ turn[:, 8 * i : 8 * i + 8] * SCALE)
            names.append(((2 * points).astype(np.int64).view(np.uint64) * places[i]).sum(axis=2))
            distances.append(distance)
        name = (names[0][:, :, None] + names[1][:, None, :]).reshape(len(units), 16)
        distance = (distances[0][:, :, None] + distances[1][:, None, :]).reshape(len(units), 16)
        closest = np.argsort(distance, axis=1, kind="stable")[:, :probes]
        keys[:, table] = mix(np.take_along_axis(name, closest, axis=1) + np.uint64(table)).view(np.int64)
    return keys


def _units(column: pa.Array) -> np.ndarray:
    x = matrix(column)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _enter(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    """A row for every cell that a vector enters."""
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            keys = cell_keys(_units(part.column(1)), tables)
            home = np.zeros(keys.shape, bool)
            home[:, :, 0] = True
            ids = np.repeat(part.column(0).to_numpy(), tables * PROBES)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel()), pa.array(home.ravel())], names=["id", "cell", "home"])


def _meet(a: np.ndarray, b: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether the ``a`` vectors are at home in a cell before this one that ``b`` enters."""
    own = a[:, :, :1]
    return ((own == b) & (own < before)).any(axis=(1, 2))


def _pairs(units: np.ndarray, cell: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one cell whose cosine is at least ``least``; rows are ordered by cell."""
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    size = np.diff(first, append=len(cell))
    for start, n in zip(first[size > FEW], size[size > FEW]):
        members = units[start : start + n]
        for low in range(0, n, 500):
            a, b = np.nonzero(members[low : low + 500] @ members.T >= least)
            yield a[a + low < b] + low + start, b[a + low < b] + start
    few, found = np.repeat(size <= FEW, size), [(first[:0], first[:0])]
    for step in range(1, min(FEW, len(cell))):
        a = np.flatnonzero(few[:-step] & (cell[:-step] == cell[step:]))
        for low in range(0, len(a), 50_000):
            part = a[low : low + 50_000]
            part = part[np.einsum("ij,ij->i", units[part], units[part + step]) >= least]
            found.append((part, part + step))
    yield tuple(np.concatenate(side) for side in zip(*found))


def _compare(group: pa.Table, tables: int, least: float) -> pa.Table:
    """Links of each vector in some cells, or in two blocks of one. A pair that also meets in a cell with
    a smaller key is counted there."""
    group = group.sort_by([("cell", "ascending"), ("id", "ascending")])
    across = group["left"][0].as_py() != group["right"][0].as_py()
    units = _units(group["vector"].combine_chunks())
    cell, ids, own, copies, home = (group[c].to_numpy() for c in ("cell", "id", "own", "copies", "home"))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    keys, known = np.empty((len(ids), tables, PROBES), np.int64), np.zeros(len(ids), bool)
    for a, b in _pairs(units, cell, least):
        picked = (home[a] | home[b]) & ((own[a] != own[b]) | (not across))
        a, b = a[picked], b[picked]
        for start in range(0, len(a), 10_000):
            left, right = a[start : start + 10_000], b[start : start + 10_000]
            new = np.unique(np.concatenate([left, right]))
            new = new[~known[new]]
            keys[new], known[new], here = cell_keys(units[new], tables), True, cell[left][:, None, None]
            again = _meet(keys[left], keys[right], here) | _meet(keys[right], keys[left], here)
            np.add.at(links, left[~again], copies[right[~again]])
            np.add.at(links, right[~again], copies[left[~again]])
        link(root, a, b)
    kept = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[kept], "links": links[kept], "root": ids[root[kept]]})


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
    size: int = 64, tables: int = TABLES, block: int = BLOCK,
) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``, and the groups they form.

    Returns one row per input row: id_col, n_links (other vectors linked with it), component_id
    (the smallest id it reaches through links, itself included) and kept (whether that is its own
    id). Every link is confirmed in double precision; some near pairs may never share a cell (with
    the default tables about 6 % of those at a cosine of exactly 0.9, under 1 % from 0.93 on).
    Equal vectors always link. Vectors that are null, zero, of another length than ``size`` (at least
    16) or hold a null or non-finite component link with nothing. Rows with a null id take no part and
    have a null component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    fit = F.col("id").isNotNull() & usable(F.col("vector"), size) & F.exists("vector", lambda x: x != 0)
    points = keep(rows.where(fit).groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "points")
    entries = points.select("rep", "vector").mapInArrow(lambda it: _enter(it, tables), "id long, cell long, home boolean")
    met = entries.groupBy("cell").agg(F.count("*").alias("n"), F.bool_or("home").alias("home")).where("n > 1 AND home")
    met = keep(met.select("cell", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "shared-cells")
    entries = keep(entries.join(small_side(met), "cell"), "meetings")
    batches = entries.count() // BATCH + 1
    batch = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cell"), F.lit(batches))).otherwise(F.col("cell"))
    pairs = (
        entries.withColumn("batch", batch).join(points.withColumnRenamed("rep", "id"), "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
    )
    found = keep(
        pairs.select("cell", "left", "right", "own", "id", "home", "copies", "vector", "batch", "blocks")
        .groupBy("batch", F.col("blocks") == 1, "left", "right")
        .applyInArrow(lambda g: _compare(g, tables, least), "id long, links long, root long"),
        "links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "root"))
    facts = links.join(groups, "id", "left").withColumnRenamed("id", "rep")
    known = points.join(facts, "rep", "left").select("vector", "rep", "copies", "links", "component")
    component = F.coalesce("component", "rep", "id")
    return (
        rows.withColumn("key", F.when(fit, F.col("vector"))).join(known.withColumnRenamed("vector", "key"), "key", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
        )
    )
