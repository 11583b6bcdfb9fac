"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.intermediate import keep


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has two columns of one type, in any order and with repeats. Returns (id, component) for
    every node that is not the smallest of its component; ``component`` is that smallest node.
    Alternates "large star" and "small star" steps, each two aggregations over the edges, until
    every node hangs on its smallest one: a logarithmic number of rounds for long chains.
    """
    a, b = edges.columns
    state = keep(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "edges",
    )
    before = _fingerprint(state)
    while before[0]:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct()
        )
        state = keep(small, "edges")
        after = _fingerprint(state)
        if after == before:
            break
        before = after
    return state.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple[int, int, int]:
    hashed = F.xxhash64("u", "v")
    row = edges.agg(
        F.count("*"),
        F.coalesce(F.sum(F.shiftright(hashed, 20)), F.lit(0)),
        F.coalesce(F.sum(hashed.bitwiseAND(F.lit(0xFFFFF))), F.lit(0)),
    ).first()
    return tuple(row)
