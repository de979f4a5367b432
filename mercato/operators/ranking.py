"""Ranked top-k reports.

``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge
of k rows per partition, so no full sort or shuffle of the input happens. The
rank is numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in top.columns])
