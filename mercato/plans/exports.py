"""Governed snapshot exports of views to subsidiaries.

An export publishes one dataset, computed for the recipient's role, as the
only content of the recipient's folder. The write itself checks every protected column: a value that is not
masked fails the job before the snapshot is marked complete, so a leak is
never published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.paths import exists, move

PHONE_MASK_PREFIX = "XXX-XXX-"
# Roles of the two subsidiaries; neither is in any allow-list, so they see masks.
SUBSIDIARY_A_ROLE = "SUBSIDIARY_A"
SUBSIDIARY_B_ROLE = "SUBSIDIARY_B"


def phone_is_masked(c: Column) -> Column:
    return c.isNull() | c.startswith(PHONE_MASK_PREFIX)


def guard_masked(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Fail the job if a protected column holds a value that is not masked."""
    guarded = {name: F.when(ok, F.col(name)).otherwise(
        F.raise_error(F.lit(f"unmasked value in protected column {name}")).cast(df.schema[name].dataType))
        for name, ok in checks.items()}
    return df.withColumns(guarded)


def export_snapshot(spark: SparkSession, df: DataFrame, folder: str,
                    checks: dict[str, Column]) -> DataFrame:
    """Publish ``df`` as the recipient's new snapshot and return what was published."""
    return publish_snapshot(spark, guard_masked(df, checks), folder)


def publish_snapshot(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Replace the snapshot in ``folder`` as a whole, so that the folder reads as ``df`` only.

    The new snapshot is written beside the folder and takes its place when it is complete. What was there before is
    moved to ``<folder>-replaced``, out of the recipient's reach; nothing is deleted.
    """
    folder, name = folder.rstrip("/"), uuid.uuid4().hex
    df.write.parquet(f"{folder}-staged/{name}")
    if exists(spark, folder):
        move(spark, folder, f"{folder}-replaced/{name}")
    move(spark, f"{folder}-staged/{name}", folder)
    return spark.read.parquet(folder)
