"""Helpers of this subpackage: written intermediates, joins by id and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph import components
from tillroll.operators.intermediate import keep, new_folder

__all__ = ["components", "keep", "new_folder", "small_side"]

#: Id lists up to this many rows (8 MB of longs) are broadcast; longer ones are shuffled.
BROADCAST_IDS = 1_000_000


def small_side(ids: DataFrame, limit: int = BROADCAST_IDS) -> DataFrame:
    """``ids`` marked for broadcast if it has at most ``limit`` rows, else as it is.

    ``ids`` should be a written table of a few numeric columns, as it is counted here.
    """
    return F.broadcast(ids) if ids.count() <= limit else ids
