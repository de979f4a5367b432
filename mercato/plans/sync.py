"""Keeping final tables in step with captured changes.

Changes arrive as rows of a change log (``batch_id``, ``action``,
``is_update`` and the raw row as JSON). They are read as a file stream and
applied one micro-batch at a time through ``foreachBatch``:

- Ledger feeds (reviews, attendance, employees, campaigns, stores, sales): a
  raw row is in the final table while its signed entries sum above zero.
- Merge feeds (expenses, revenue): per key, the greatest batch decides, so a
  batch delivered again later, or out of order, has no further effect.

Raw rows and changes are kept as a history, dealt into buckets by a hash of
the row or key, and so is the final table. A micro-batch appends its entries
to the history and recomputes the final rows of the touched buckets from it;
all other buckets stay as they are. Every step is written once per source, so
a replayed or restarted epoch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.feeds import FEEDS, Feed
from mercato.functions.cleaning import parse_amount
from mercato.operators.ledger import base_entries, change_entries, ledger_schema, live_rows
from mercato.operators.merge import delete_using, latest_batch_winners
from mercato.plans.backfill import FINALIZE, expense_columns
from mercato.session import query_name
from mercato.sources.buckets import BUCKETS, BucketedTable

LEDGER_FEEDS = ("reviews", "attendance", "employees", "campaigns", "stores", "store_sales")
MERGE_FEEDS = ("expenses", "revenue")
# How often each feed's sync runs when started with a processing-time trigger.
SYNC_INTERVALS = {"expenses": "5 minutes", "revenue": "5 minutes"}
DEFAULT_SYNC_INTERVAL = "1 minute"

#: Parts of a bucket that tasks recompute on their own.
BUCKET_PARTS = 32

CHANGE_META = ("change_id", "batch_id", "committed_at", "action", "is_update")


def parse_changes(change_log: DataFrame, feed: Feed) -> DataFrame:
    """Change rows of one feed with the raw row parsed into typed columns (missing key = NULL)."""
    rows = change_log.filter(F.col("feed") == F.lit(feed.name))
    parsed = rows.withColumn("_row", F.from_json(F.col("row_json"), feed.schema))
    return parsed.select(*CHANGE_META, *[F.col(f"_row.{n}").alias(n) for n in feed.names])


class SyncedTable:
    """A final table and the history of raw rows and changes that it follows from, both under ``root``."""

    def __init__(self, spark: SparkSession, feed: str, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.feed = FEEDS[feed]
        self.root = root.rstrip("/")
        self.ledger = feed in LEDGER_FEEDS
        if not self.ledger and feed not in MERGE_FEEDS:
            raise ValueError(f"feed {feed!r} is not kept in step through changes")
        self.key = "row_hash" if self.ledger else self.feed.key[0]
        # The fingerprint of a row only chooses its bucket; storing it would take more room than most rows.
        entries = T.StructType([f for f in ledger_schema(self.feed) if f.name != "row_hash"]) if self.ledger else _change_schema(self.feed)
        self.history = BucketedTable(spark, f"{self.root}/history", entries, buckets)
        rows = self._final_rows(spark.createDataFrame([], T.StructType([*entries, T.StructField("bucket", T.IntegerType())])))
        self.final = BucketedTable(spark, f"{self.root}/final", rows.drop("bucket").schema, buckets)
        #: Change rows applied since this object was made, redelivered ones included.
        self.applied = 0

    def _final_rows(self, history: DataFrame) -> DataFrame:
        """Final rows, with their ``bucket``, that follow from the whole history of their buckets."""
        if self.ledger:
            parts = history.withColumn("_part", F.pmod(F.xxhash64(*self.feed.names), F.lit(BUCKET_PARTS)))
            return FINALIZE[self.feed.name](live_rows(parts, self.feed, ("bucket", "_part"))).drop("_part")
        history = history.drop("bucket")
        loaded = FINALIZE[self.feed.name](history.where(F.col("batch_id").isNull()).drop("batch_id", "action"))
        changes = history.where(F.col("batch_id").isNotNull())
        rows = delete_using(loaded, changes, [self.key]).unionByName(_RESOLVE[self.feed.name](changes))
        return rows.withColumn("bucket", self.history.bucket_of(self.key))

    def _record(self, entries: DataFrame, source: str) -> None:
        if not self.history.written(source):
            self.history.write(entries.withColumn("bucket", self.history.bucket_of(self.key)).drop("row_hash"), source)

    def refresh(self) -> None:
        """Recompute the buckets of the final table whose history has grown. Each run names the last history run it follows from."""
        followed = self.final.sources()
        stale = [bucket for bucket, run in self.history.newest().items() if bucket is not None and followed.get(bucket, "") < run]
        if stale:
            rows = self._final_rows(self.history.history(stale))
            self.final.write(rows, self.history.last_run(), stale, dealt=self.ledger)

    def load_base(self, raw: DataFrame, source: str = "load", refresh: bool = True) -> None:
        """Load raw rows that have no batch. Each ``source`` is loaded once.

        Without ``refresh`` the final table follows with the next changes, or when ``refresh`` is called.
        """
        if self.ledger:
            entries = base_entries(raw, self.feed)
        else:
            entries = raw.select(F.lit(None).cast("bigint").alias("batch_id"), F.lit("INSERT").alias("action"), *self.feed.names)
        self._record(entries, source)
        if refresh:
            self.refresh()

    def apply(self, changes: DataFrame, epoch: int) -> None:
        """Apply one micro-batch of parsed change rows (stream epoch ``epoch``).

        A batch without changes of this feed writes nothing.
        """
        count = changes.count()
        if not count:
            return
        self.applied += count
        if self.ledger:
            entries = change_entries(changes, self.feed)
        else:
            entries = changes.filter(F.col(self.key).isNotNull()).select(
                F.col("batch_id").cast("bigint").alias("batch_id"), F.upper("action").alias("action"), *self.feed.names).dropDuplicates()
        self._record(entries, f"epoch {epoch}")
        self.refresh()

    def read(self) -> DataFrame:
        return self.final.current()


def _change_schema(feed: Feed) -> T.StructType:
    return T.StructType([T.StructField("batch_id", T.LongType(), True),
                         T.StructField("action", T.StringType(), True)] + list(feed.schema.fields))


def _resolve_expenses(history: DataFrame) -> DataFrame:
    won = latest_batch_winners(
        history, "expense_id", F.col("amount").isNotNull(),
        ["dates", "amount", "employee_id", "category", "comments"], [])
    kept = won.filter(F.col("keep"))
    return kept.select(*expense_columns(kept))


def _resolve_revenue(history: DataFrame) -> DataFrame:
    staged = history.withColumn("_amount", parse_amount("revenue_amount"))
    won = latest_batch_winners(staged, "revenue_id", F.lit(True),
                               ["revenue_date", "_amount", "store_id", "region"], [])
    return won.filter(F.col("keep")).select(
        "revenue_id", "store_id", F.col("_amount").alias("revenue_amount"), "revenue_date", "region")


_RESOLVE = {"expenses": _resolve_expenses, "revenue": _resolve_revenue}


def start_sync(change_stream: DataFrame, sync: SyncedTable, checkpoint: str,
               trigger: str = "availableNow") -> StreamingQuery:
    """Start the stream applying a feed's changes to its final table.

    ``trigger`` is ``availableNow`` (apply everything waiting, then stop) or a
    processing interval such as ``1 minute``; an interval with no new change
    files runs no batch.
    """
    parsed = parse_changes(change_stream, sync.feed)
    writer = (parsed.writeStream.foreachBatch(lambda df, epoch: sync.apply(df, epoch))
              .option("checkpointLocation", checkpoint)
              .queryName(query_name(f"{sync.feed.name}_sync")))
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def sync_interval(feed: str) -> str:
    return SYNC_INTERVALS.get(feed, DEFAULT_SYNC_INTERVAL)
