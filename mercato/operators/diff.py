"""Net inserts and deletes between two snapshots of a table.

Rows are matched as multisets on all columns (NULL equal to NULL) with one
aggregation; rows present more often on one side are emitted as many times as
the difference. An output row is flagged as an update when its business key
has rows on both sides of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def diff_counts(counts: DataFrame, columns: list[str], update_key: str | None) -> DataFrame:
    """Changes from per-row copy counts ``old_copies`` and ``new_copies``.

    The update flag is a window over the changed rows only (one row per
    distinct changed row, before repeats are expanded). Rows without a key are
    spread by their content instead of meeting in one partition.
    """
    delta = F.col("new_copies") - F.col("old_copies")
    changed = counts.filter(delta != 0).select(
        F.when(delta > 0, F.lit("INSERT")).otherwise(F.lit("DELETE")).alias("action"),
        F.abs(delta).alias("_copies"), *columns)
    if update_key is None:
        flagged = changed.withColumn("is_update", F.lit(False))
    else:
        key = F.col(update_key)
        spread_key = F.coalesce(key, F.to_json(F.struct(*[F.col(c) for c in columns])))
        by_key = Window.partitionBy(spread_key)
        both = F.min("action").over(by_key) != F.max("action").over(by_key)
        flagged = changed.withColumn("is_update", key.isNotNull() & both)
    rows = flagged.withColumn("_n", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
    return rows.select("action", "is_update", *columns)


def snapshot_diff(old: DataFrame, new: DataFrame, columns: list[str],
                  update_key: str | None = None) -> DataFrame:
    """Rows of ``new`` not matched in ``old`` as INSERT, the reverse as DELETE."""
    both = (old.select(*columns, F.lit(1).alias("_o"), F.lit(0).alias("_n"))
            .unionByName(new.select(*columns, F.lit(0).alias("_o"), F.lit(1).alias("_n"))))
    counts = both.groupBy(*columns).agg(F.sum("_o").cast("bigint").alias("old_copies"),
                                        F.sum("_n").cast("bigint").alias("new_copies"))
    return diff_counts(counts, columns, update_key)
