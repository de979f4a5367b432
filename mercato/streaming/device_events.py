"""The live device-event stream: landed files -> raw event table -> processed table.

Both steps are file streams with checkpoints. The file sink records each
committed micro-batch in its metadata log, so a restart neither loses nor
repeats a file, and readers of the sink folder see committed files only.
Files present before the first run are picked up by the first micro-batch.
No watermark is used: an event that arrives weeks late is appended like any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.feeds import DEVICE_EVENTS
from mercato.functions.events import accepted_events
from mercato.session import query_name
from mercato.sources.paths import make_dirs

# How often newly loaded raw events are forwarded to the processed table.
FORWARD_INTERVAL = "5 minutes"
# Most landed files one micro-batch takes, so a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 100_000


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def landed_files_stream(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Landed JSON files as rows of (file_path, arrived_at, body), one row per file.

    Each file is read whole; its modification time stands for its arrival.
    ``max_files_per_trigger`` bounds a micro-batch when many small files wait.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("body"))


def start_ingest(files: DataFrame, raw_dir: str, checkpoint: str,
                 trigger: str = "availableNow") -> StreamingQuery:
    """Load every readable landed file into the typed raw event table; skip the rest."""
    events = accepted_events(files)
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(query_name("device_events_ingest")))
    return _trigger(writer, trigger).start(raw_dir)


def start_forward(spark: SparkSession, raw_dir: str, processed_dir: str, checkpoint: str,
                  trigger: str = FORWARD_INTERVAL) -> StreamingQuery:
    """Append newly loaded raw events to the processed table with their load time.

    Nothing is deduplicated or dropped: repeated and late events pass through.
    """
    make_dirs(spark, raw_dir)  # the forward stream may start before ingest has written anything
    raw = spark.readStream.schema(DEVICE_EVENTS.schema).parquet(raw_dir)
    stamped = raw.withColumn("ingestion_time", F.localtimestamp())
    writer = (stamped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(query_name("device_events_sync")))
    return _trigger(writer, trigger).start(processed_dir)


def processed_stream(spark: SparkSession, processed_dir: str) -> DataFrame:
    schema = DEVICE_EVENTS.schema.add("ingestion_time", "timestamp_ntz")
    return spark.readStream.schema(schema).parquet(processed_dir)
