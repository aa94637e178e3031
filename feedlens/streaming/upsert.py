"""Keyed upserts of micro-batches into a stored Parquet table.

A micro-batch holds the new value of every key it changed (the authoritative
value kept by the streaming aggregation's state).  It is written to a folder of
its own, named by the batch, and the table's value of a key is the one of its
latest batch.  So a small batch costs a small write, and a batch that is
replayed after a stop replaces nothing but its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
KEY = "_key"


class KeyedUpsert:
    """A ``foreachBatch`` sink storing rows by ``keys`` under ``target``."""

    def __init__(self, target: str, keys: list[str]):
        self.target, self.keys = target, keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(KEY, F.struct(*self.keys))
         .write.mode("overwrite").parquet(f"{self.target}/{BATCH}={batch_id}"))


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The latest row of each key."""
    stored = spark.read.parquet(target)
    columns = [c for c in stored.columns if c not in (KEY, BATCH)]
    return (stored.groupBy(KEY).agg(F.max_by(F.struct(*columns), BATCH).alias("latest"))
            .select("latest.*"))
