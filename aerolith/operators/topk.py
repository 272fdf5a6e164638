"""Top-k reports with a 1-based rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with ``rank`` 1..k.

    ``order`` must be a total order (end it with a unique tie-break). The limit
    plans as a take-ordered step, where each partition keeps only its own top
    ``k``; the rank window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col)
    return top.select(rank, *df.columns)
