"""Top-k per group.

``first_per_group`` answers top-1 questions with a plain aggregate over a struct sort key, so
it needs no window: partial aggregation keeps one row per group and map task before the
shuffle, which makes it immune to a group holding a large share of the rows.

``top_k_per_group`` uses ``row_number``; Spark plans it with a partial ``WindowGroupLimit``
below the shuffle, so at most k rows per group leave each map task.

Ties are broken by the listed order columns; callers end the order with the group's name so
every result is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Order:
    """One sort column: direction and where nulls go."""

    def __init__(self, name: str, descending: bool = False, nulls_first: bool = False):
        self.name = name
        self.descending = descending
        self.nulls_first = nulls_first

    def window_column(self) -> Column:
        col = F.col(self.name)
        if self.descending:
            return col.desc_nulls_first() if self.nulls_first else col.desc_nulls_last()
        return col.asc_nulls_first() if self.nulls_first else col.asc_nulls_last()

    def key_fields(self, index: int) -> list[Column]:
        """Fields whose ascending struct order equals this column's order."""
        col = F.col(self.name)
        null_rank = col.isNotNull() if self.nulls_first else col.isNull()
        value = -col if self.descending else col
        return [null_rank.alias(f"n{index}"), value.alias(f"v{index}")]


def desc(name: str, nulls_first: bool = False) -> Order:
    return Order(name, descending=True, nulls_first=nulls_first)


def asc(name: str, nulls_first: bool = False) -> Order:
    return Order(name, descending=False, nulls_first=nulls_first)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Order], carry: Sequence[str]
) -> DataFrame:
    """The first row of each group under ``order``, keeping ``keys`` and ``carry`` columns.

    Descending order is supported for numeric columns only (the key negates them).
    """
    fields = [f for i, o in enumerate(order) for f in o.key_fields(i)]
    fields += [F.col(c).alias(f"c_{c}") for c in carry]
    best = F.min(F.struct(*fields)).alias("best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"best.c_{c}").alias(c) for c in carry]
    )


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order], k: int) -> DataFrame:
    """At most ``k`` rows per group, the first under ``order``; columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*[o.window_column() for o in order])
    rank = "__row_in_group"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(int(k))).drop(rank)


def preview(df: DataFrame, order: Sequence[Order], n: int = 20) -> DataFrame:
    """The first ``n`` rows under ``order``, as a console preview shows them."""
    return df.orderBy(*[o.window_column() for o in order]).limit(int(n))
