"""Documents mixed by source to target amounts, with weights that change during training.

Every source has a target number of words and a schedule: its weight at the start and at the end
of training, changing evenly between. The integral of the schedule is the source's cumulative
demand for words. Inverting it gives each document the moment at which its words are due, and
documents sorted by that moment form the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.shared import keep

#: Parts of a source whose word counts are summed apart, so that no source meets in one task.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source_size`` and ``weight``.

    Targets are in proportion to the weights and add up to ``share`` times all sizes, but none is
    above ``most`` times its source's size: the rest goes to the other sources by weight.
    """
    every = W.partitionBy(F.lit(0))  # a row per source
    limit = F.col("source_size") * F.lit(float(most))
    before = every.orderBy(limit / F.col("weight"), "place").rowsBetween(W.unboundedPreceding, -1)
    ranked = (
        sources.withColumn("limit", limit).withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("others", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("limit") * F.col("others") <= F.col("left") * F.col("weight"))
    )
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0.0))
    return ranked.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / open_weight)).drop(
        "limit", "total", "left", "others", "full"
    )


def due(amount: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source has asked for this share of its words.

    The weight goes evenly from ``start`` to ``end``, so demand is a parabola of time.
    """
    slope = end - start
    root = F.sqrt(start * start + slope * (start + end) * amount)
    return F.when(F.abs(slope) < 1e-9, amount).otherwise((root - start) / slope)


def default_schedule(place: Column) -> tuple[Column, Column, Column]:
    """Weight, start and end of the source at this place in order: weights 5, 2 and 1 in turn.

    Heavy sources fade out during training, light ones come in towards its end.
    """
    turn = F.pmod(place, F.lit(3))
    by_turn = lambda a, b, c: F.when(turn == 0, a).when(turn == 1, b).otherwise(c)
    return by_turn(5.0, 2.0, 1.0), by_turn(1.5, 1.0, 0.5), by_turn(0.5, 1.0, 1.5)


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    share: float = 1.5, most: int = 2, schedule=default_schedule,
) -> DataFrame:
    """How often each document is taken, and when.

    Returns one row per input row: id_col, size (words), source_size, target and taken (words of
    all its copies), copies and positions (a moment from 0 to 1 for each copy), in ranges sorted by
    the first position; documents that are not taken come last. Copies are whole documents, at most
    ``most`` of each; a source's taken words miss its target by half a document at most. A null
    source is a source, last in order. Documents without words are taken with no words. Repeated
    rows count each time. ``schedule`` gives weight, start and end for a source's place in order.
    """
    missing = F.col("source").isNull()
    order = F.xxhash64("id", "size")
    rows = keep(
        docs.select(F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"), F.col(source_col).alias("source"))
        .withColumn("order", order).withColumn("part", F.shiftright("order", 64 - PARTS.bit_length() + 1).cast("int"))
        .withColumn("missing", missing).withColumn("source", F.coalesce("source", F.lit(""))),
        "sized",
    )
    key = ["missing", "source"]
    parts = rows.groupBy(*key, "part").agg(F.sum("size").alias("part_size"))
    earlier = W.partitionBy(*key).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    sources = parts.groupBy(*key).agg(F.sum("part_size").alias("source_size"))
    sources = sources.withColumn("place", F.row_number().over(W.partitionBy(F.lit(0)).orderBy(*key)) - 1)
    weight, start, end = schedule(F.col("place"))
    sources = targets(sources.withColumn("weight", weight), share, most).withColumn("start", start).withColumn("end", end)
    plan = keep(parts.join(sources, key), "mix-plan")
    inside = W.partitionBy(*key, "part").orderBy("order", "id").rowsBetween(W.unboundedPreceding, -1)
    rounds = F.col("target") / F.col("source_size")
    begin = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    again = (F.col("begin") + F.col("size") / 2) < (rounds - F.floor(rounds)) * F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.floor(rounds) + F.when(again, 1).otherwise(0)).otherwise(1)
    asked = lambda i: F.least((i * F.col("source_size") + F.col("begin")) / F.greatest("target", F.lit(1e-9)), F.lit(1.0))
    moments = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: due(asked(i), F.col("start"), F.col("end"))))
    return (
        rows.join(plan, [*key, "part"]).withColumn("begin", begin).withColumn("copies", copies.cast("int"))
        .withColumn("positions", F.coalesce(moments, F.array().cast("array<double>")))
        .withColumn("first", F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)))
        .repartitionByRange("first", "id").sortWithinPartitions("first", "id")
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "positions")
    )
