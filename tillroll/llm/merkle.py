"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are leaves, in order of their ids, of one tree for each source; the roots of these trees, in
order of the sources, are the leaves of the top tree. Every ``ARITY`` neighbours become the hash of
their hashes until one is left.

Trees are cut into superblocks of SPAN leaves, which reduce to one node each. Nodes of a level are
reduced the same way until each tree has one. On the way back, a superblock's nodes meet the proof
of the node above it, found among the others of its level: one task then finishes the proofs inside
the superblock, joins them with the outer one, and folds each received row along its whole proof.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.shared import keep

ARITY = 3
#: Levels and leaves of a superblock.
LEVELS = 6
SPAN = ARITY**LEVELS
#: Ranges of ordered rows are broadcast up to this number (under 100 MB with long source names).
BROADCAST_RANGES = 200_000


def node(hashes: str) -> str:
    return hashlib.sha256(hashes.encode()).hexdigest()


def reduce_block(leaves: list[str], levels: int | None) -> tuple[str, list[list[str]]]:
    """The one node above ``leaves``, and each leaf's steps to it: the hashes that are hashed
    together with ``*`` in its own place.

    Without ``levels`` the last node is reached as soon as one is left.
    """
    steps: list[list[str]] = [[] for _ in leaves]
    below, width = leaves, 1
    while len(below) > 1 if levels is None else width < ARITY**levels:
        above = []
        for start in range(0, len(below), ARITY):
            run = below[start : start + ARITY]
            above.append(node("".join(run)))
            for i in range(len(run)):
                step = "".join([*run[:i], "*", *run[i + 1 :]])
                for leaf in range((start + i) * width, min((start + i + 1) * width, len(leaves))):
                    steps[leaf].append(step)
        below, width = above, width * ARITY
    return below[0], steps


def fold(leaf: str, proof: list[str]) -> str:
    """The root that follows from a leaf's hash and its proof."""
    for step in proof:
        leaf = node(step.replace("*", leaf))
    return leaf


def _levels(nodes: int) -> int | None:
    """A tree's only superblock ends with its root, others after all their levels."""
    return None if nodes <= SPAN else LEVELS


def _above(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    top, _ = reduce_block(block["hash"].tolist(), _levels(block["nodes"].iloc[0]))
    first = block.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // SPAN], "nodes": [-(-first["nodes"] // SPAN)], "hash": [top]})


def _below(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a superblock's nodes up to where ``outer`` leads."""
    block = block.sort_values("place", ignore_index=True)
    _, steps = reduce_block(block["hash"].tolist(), _levels(block["nodes"].iloc[0]))
    above = list(outer["proof"].iloc[0])
    return block[["tree", "place"]].assign(proof=[s + above for s in steps])


def _finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The same for leaves, which are folded right away."""
    block = block.sort_values("place", ignore_index=True)
    proofs = _below(block, outer)["proof"]
    root = fold(block["hash"].iloc[0], proofs.iloc[0])
    folded = [fold(leaf, proof) for leaf, proof in zip(block["received"], proofs)]
    return block[["id", "hash"]].assign(subroot=outer["subroot"].iloc[0], root=root, proof=proofs, folded=folded)


def _ordered(rows: DataFrame, tree: str, order: list[str], label: str) -> DataFrame:
    """``rows`` with their ``place`` in each tree from 0 on, and how many ``nodes`` that has.

    Rows are sorted in ranges, so that a large tree spreads over many tasks; then each range is
    moved by the rows before it.
    """
    rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = keep(rows.withColumn("line", F.monotonically_increasing_id()).withColumn("range", F.shiftright("line", 33)), label)
    ranges = rows.groupBy(tree, "range").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    all_, earlier = W.partitionBy(tree), W.partitionBy(tree).orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.select(
        tree, "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("move"), F.sum("rows").over(all_).alias("nodes")
    )
    ranges = keep(ranges, "ranges")
    ranges = F.broadcast(ranges) if ranges.count() <= BROADCAST_RANGES else ranges
    return rows.join(ranges, [tree, "range"]).withColumn("place", F.col("line") + F.col("move")).drop("line", "range", "move")


NODES = "tree string, place long, nodes long, hash string"
PROOFS = "tree string, place long, proof array<string>"


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all superblock levels, from ``nodes`` up to a single one for each tree."""
    levels, most = [nodes], nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        block = F.floor(F.col("place") / SPAN)
        levels.append(keep(levels[-1].groupBy("tree", block.alias("block")).applyInPandas(_above, NODES), "nodes"))
        most = -(-most // SPAN)
    return levels


def _descend(levels: list[DataFrame], outer: DataFrame, last: int = 0) -> DataFrame:
    """Proofs of the nodes of level ``last``, given those of the highest one."""
    for nodes in reversed(levels[last:-1]):
        outer = keep(_meet(nodes, outer, _below, PROOFS), "proofs")
    return outer


def _meet(nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
    nodes = nodes.withColumn("block", F.floor(F.col("place") / SPAN))
    outer = outer.withColumnRenamed("place", "block")
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(function, schema)


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values in a form that tells their borders: byte count, colon, value; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.encode(F.concat(*parts), "UTF-8"), 256)


def merkle_manifest(
    docs: DataFrame, received: Column | None = None, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
) -> DataFrame:
    """Hash every row into a tree and check the texts of a copy, ``received``, against its root.

    Returns one row per input row: id_col, leaf (the hash of its ``columns``), subroot (of its
    source's tree), root, proof (for every level the hashes in order, with ``*`` in the row's own
    place), folded_root (what follows from the received text and the proof) and verified (whether it
    is the root). Without ``received`` the rows check themselves. A null source is a source, the
    first one. Null ids come first in their tree; rows with one id are ordered by their hashes, so
    that the root depends on the rows alone. Other columns are ignored.
    """
    received = F.col(text_col) if received is None else received
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    copied = row_hash(*(received if c == text_col else F.col(c) for c in columns))
    leaves = docs.select(F.col(id_col).alias("id"), tree.alias("tree"), row_hash(*map(F.col, columns)).alias("hash"), copied.alias("received"))
    leaves = keep(_ordered(keep(leaves, "leaves"), "tree", ["id", "hash", "received"], "ordered-leaves"), "placed-leaves")
    trees = _climb(leaves.select("tree", "place", "nodes", "hash"))
    subroots = trees[-1].select(F.lit("").alias("top"), F.col("tree").alias("source"), F.col("hash").alias("subroot"))
    subroots = keep(_ordered(subroots, "top", ["source"], "subroots"), "placed-subroots")
    top = _climb(subroots.select(F.col("top").alias("tree"), "place", "nodes", F.col("subroot").alias("hash")))
    highest = top[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"))
    outer = _descend(top, highest).select("place", "proof").join(subroots.select("place", "source", "subroot"), "place")
    outer = outer.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "subroot")
    if len(trees) > 1:
        names = outer.select("tree", "subroot")
        outer = _descend(trees, outer.drop("subroot"), last=1).join(names, "tree")
    kind = leaves.schema["id"].dataType.simpleString()
    schema = f"id {kind}, hash string, subroot string, root string, proof array<string>, folded string"
    out = _meet(leaves, outer, _finish, schema)
    return out.select(
        F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "proof",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
