"""Signed dedup ledger for feeds kept in step through captured changes.

Each ledger entry is a raw row with its fingerprint, the batch it came from,
its action and a signed weight: +1 per copy in the initial load (batch 0),
+1 per batch that INSERTs the row and -1 per batch that DELETEs it. Identical
change rows delivered twice within one batch count once. A raw row is live
while its weights sum above zero, so:

- replaying a batch, or a batch delivered twice, changes nothing;
- deleting one of two identical rows leaves the other live;
- insert, delete and insert again leaves the row live;
- a delete of a row that never existed has no effect;
- batches may be applied in any order.

Rows are compared on all raw columns (NULL equal to NULL); the fingerprint
leads every grouping and join key so the shuffle partitions on one compact
value. Everything is a join or an aggregation; no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.feeds import Feed
from mercato.functions.cleaning import record_hash

LEDGER_META = (("batch_id", T.LongType()), ("action", T.StringType()),
               ("weight", T.LongType()), ("row_hash", T.StringType()))


def ledger_schema(feed: Feed) -> T.StructType:
    meta = [T.StructField(n, t, True) for n, t in LEDGER_META]
    return T.StructType(meta + list(feed.schema.fields))


def _signed(action: Column) -> Column:
    return F.when(F.upper(action) == F.lit("DELETE"), F.lit(-1)).otherwise(F.lit(1)).cast("bigint")


def base_entries(raw: DataFrame, feed: Feed) -> DataFrame:
    """Ledger entries for the rows of the initial load: no batch, one +1 per copy."""
    return raw.select(
        F.lit(None).cast("bigint").alias("batch_id"), F.lit("INSERT").alias("action"),
        F.lit(1).cast("bigint").alias("weight"), record_hash(feed.names).alias("row_hash"),
        *feed.names)


def change_entries(changes: DataFrame, feed: Feed) -> DataFrame:
    """Ledger entries for parsed change rows (``batch_id``, ``action`` + raw columns).

    Identical change rows of one batch collapse to one entry.
    """
    entries = changes.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.upper(F.col("action")).alias("action"), _signed(F.col("action")).alias("weight"),
        record_hash(feed.names).alias("row_hash"), *feed.names)
    return entries.dropDuplicates(["batch_id", "action", "row_hash", *feed.names])


def row_counts(ledger: DataFrame, feed: Feed, by: tuple[str, ...] = ("row_hash",)) -> DataFrame:
    """Per distinct raw row: ``net`` weight, ``base_copies`` and ``deleted`` (any DELETE).

    Rows compare on all raw columns with NULL equal to NULL. Change entries
    repeated across epochs (replays) are counted once per batch and action.

    Equal rows must agree on the columns ``by``, which also go into the result.
    Rows are shuffled once, by these columns, and the result stays dealt out so.
    """
    row, is_base = [*by, *feed.names], F.col("batch_id").isNull()
    entries = ledger.repartition(*by).groupBy(*row, "batch_id", "action").agg(
        F.sum("weight").alias("_copies"), F.max("weight").alias("_once"))
    return entries.groupBy(*row).agg(
        F.sum(F.when(is_base, F.col("_copies")).otherwise(F.col("_once"))).alias("net"),
        F.sum(F.when(is_base, F.col("_copies")).otherwise(F.lit(0))).alias("base_copies"),
        F.max(F.col("action") == F.lit("DELETE")).alias("deleted"))


def live_rows(ledger: DataFrame, feed: Feed, by: tuple[str, ...] = ("row_hash",)) -> DataFrame:
    """Distinct raw rows whose net weight is above zero."""
    return row_counts(ledger, feed, by).filter(F.col("net") > 0)
