"""Texts packed into training sequences of fixed length by conflict-constrained best fit.

Bins are kept in order of their free room. Each carries two bitmaps: the sources and the clusters
of duplicates it already holds. An item goes to the bin with the least room that fits it, and if
that one holds the same source or cluster, the search continues with the next in order, until the
tightest compatible bin is found. Longest items are placed first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import keep
from tillroll.llm.words import chunks, word_starts

#: Items that one task packs on average.
PART_ITEMS = 20_000


class Bins:
    """Open bins of equal capacity, found by their free room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set if some bin has room r
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def _file(self, bin_: int, room: int) -> None:
        if room:
            self.by_room.setdefault(room, []).append(bin_)
            self.rooms |= 1 << room

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Bin and offset for an item; ``source`` and ``cluster`` are its bits."""
        ahead = self.rooms >> size
        room = size
        while ahead:
            step = (ahead & -ahead).bit_length() - 1
            room, ahead = room + step, ahead >> step
            shelf = self.by_room[room]
            for i in range(len(shelf) - 1, -1, -1):
                bin_ = shelf[i]
                if not (self.sources[bin_] & source or self.clusters[bin_] & cluster):
                    shelf[i] = shelf[-1]
                    shelf.pop()
                    if not shelf:
                        self.rooms &= ~(1 << room)
                    self.sources[bin_] |= source
                    self.clusters[bin_] |= cluster
                    self._file(bin_, room - size)
                    return bin_, self.capacity - room
            room, ahead = room + 1, ahead >> 1
        self.sources.append(source)
        self.clusters.append(cluster)
        self._file(len(self.sources) - 1, self.capacity - size)
        return len(self.sources) - 1, 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words in place of the first column, a text."""
    for part in chunks(batches, 0):
        _, offsets, starts = word_starts(part.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.diff(np.searchsorted(starts, offsets))), *part.columns[1:]], names=["n", *part.schema.names[1:]])


def _pack(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    items = items.sort_values(["words", "id", "piece"], ascending=[False, True, True], ignore_index=True)
    bins = Bins(capacity)
    expected = max(1, -(-int(items["words"].sum()) // capacity))
    sources = Counter(items["source"])
    lanes = {s: -(-5 * n // (4 * expected)) for s, n in sources.items()}
    first, total = {}, 0
    for source in sorted(sources):
        first[source], total = total, total + lanes[source]
    repeated = {c: i for i, c in enumerate(sorted(c for c, n in Counter(items["cluster"]).items() if n > 1))}
    seen: Counter = Counter()
    spots = []
    for words, source, cluster in zip(items["words"].tolist(), items["source"].tolist(), items["cluster"].tolist()):
        lane = first[source] + seen[source] % lanes[source]
        seen[source] += 1
        spots.append(bins.place(words, 1 << lane, 1 << repeated[cluster] if cluster in repeated else 0))
    items["bin"] = [(int(items["part"].iloc[0]) << 32) + b for b, _ in spots]
    items["offset"] = [o for _, o in spots]
    return items[["id", "piece", "start", "words", "bin", "offset"]]


def pack_documents(
    docs: DataFrame, cluster: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", capacity: int = 2048, part_items: int = PART_ITEMS, apart_col: str | None = None,
) -> DataFrame:
    """Place every word of every document in a bin of ``capacity`` words.

    Returns one row per piece: id_col, piece, start (the piece's first word in its document), words,
    bin and offset (its first word's place in the bin). A document longer than a bin fills whole
    bins, and its rest is packed like a short document; one without words has one piece without
    words in no bin. No bin holds two pieces of one ``cluster`` (by default, equal texts), nor of one
    source; a source with more documents than bins may appear in a bin as often as an even spread of
    its documents takes. A null source is a source. Repeated rows are packed each time. Documents that
    differ in ``apart_col``, a column of few values such as the language, share no bin.
    """
    cluster = F.xxhash64(text_col) if cluster is None else cluster
    source = F.coalesce(F.concat(F.lit("="), source_col), F.lit(""))
    apart = F.coalesce(F.concat(F.lit("="), F.col(apart_col).cast("string")), F.lit("")) if apart_col else F.lit("")
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"), source.alias("source"), cluster.cast("long").alias("cluster"), apart.alias("apart"))
    rows = rows.mapInArrow(_count_words, f"n long, id {rows.schema['id'].dataType.simpleString()}, source string, cluster long, apart string")
    full = F.floor(F.col("n") / capacity)
    rows = keep(
        rows.withColumn("cluster", F.coalesce("cluster", F.xxhash64("id"))).withColumn("full", full.cast("int")).withColumn("rest", (F.col("n") % capacity).cast("int")).withColumn("salt", F.rand(7)),
        "items",
    )
    # Each value of ``apart`` has parts of its own: their first number and how many there are.
    parts, total = [], 0
    for value, n in sorted(rows.where("rest > 0").groupBy("apart").count().collect()) or [("", 0)]:
        parts += [F.lit(value), F.array(F.lit(total), F.lit(n // part_items + 1))]
        total += n // part_items + 1
    span = F.create_map(*parts)[F.col("apart")]
    part = span[0] + F.floor(F.col("salt") * span[1])
    kind = rows.schema["id"].dataType.simpleString()
    names = ("id", "piece", "start", "words", "bin", "offset")
    rests = (
        rows.where("rest > 0")
        .select("id", F.col("full").alias("piece"), (F.col("full").cast("long") * capacity).alias("start"), F.col("rest").alias("words"), "source", "cluster", part.cast("int").alias("part"))
        .groupBy("part").applyInPandas(lambda g: _pack(g, capacity), f"id {kind}, piece int, start long, words int, bin long, offset int")
    )
    whole = rows.where("full > 0").select("id", F.explode(F.sequence(F.lit(0), F.col("full") - 1)).alias("piece")).select(
        "id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), F.lit(capacity).alias("words"),
        (-1 - F.monotonically_increasing_id()).alias("bin"), F.lit(0).alias("offset"),
    )
    blank = rows.where("n = 0").select("id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), F.lit(0).alias("words"), F.lit(None).cast("long").alias("bin"), F.lit(None).cast("int").alias("offset"))
    return rests.unionByName(whole).unionByName(blank).select(F.col("id").alias(id_col), *names[1:])
