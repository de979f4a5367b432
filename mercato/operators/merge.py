"""Key-based reductions: keep the greatest version of each key, and resolve
captured changes where the latest batch wins.

Both are one aggregation of ``max`` over a struct, so Spark combines partial
results before the shuffle and a hot key costs one row per map task.
Struct order compares fields left to right with NULL lowest; text compares by
code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, key: str, order: list[str | Column],
                     carry: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by the ``order`` columns.

    ``carry`` names extra columns to keep from that row; exact ties are
    identical in every ordered column, so any of them may be returned.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    carry = carry or []
    best = F.max(F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                          *[F.col(c).alias(c) for c in carry])).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{n}").alias(n) for n in names],
                      *[F.col(f"_best.{c}").alias(c) for c in carry])


def latest_batch_winners(changes: DataFrame, key: str, valid_insert: Column,
                         order: list[str], carry: list[str]) -> DataFrame:
    """Resolve changes per key: the greatest batch decides.

    Returns one row per key in ``changes`` with ``keep`` true when that batch
    holds a valid INSERT for the key (the greatest of them by ``order`` is
    carried), false when it holds only DELETEs or invalid INSERTs.
    """
    staged = changes.filter(F.col(key).isNotNull()).withColumn(
        "_valid", (F.upper(F.col("action")) != F.lit("DELETE")) & valid_insert)
    best = F.max(F.struct(F.col("batch_id").alias("_batch"), F.col("_valid").alias("_valid"),
                          *[F.col(c).alias(f"_o_{c}") for c in order],
                          *[F.col(c).alias(c) for c in carry if c not in order])).alias("_w")
    won = staged.groupBy(key).agg(best)
    return won.select(key, F.col("_w._valid").alias("keep"),
                      *[F.col(f"_w._o_{c}").alias(c) for c in order],
                      *[F.col(f"_w.{c}").alias(c) for c in carry if c not in order])


def delete_using(target: DataFrame, deletes: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows without a match in ``deletes`` on ``keys`` (NULL keys never match)."""
    return target.join(deletes.select(*keys).distinct(), keys, "left_anti")


def insert_if_absent(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Target plus the source rows whose ``keys`` it does not hold yet."""
    new = source.join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(new)
