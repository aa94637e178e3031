"""Storing documents laid out by a key, and measuring what a lookup reads.

A secondary index in a document store becomes a partitioned layout here:
documents are written into one folder per key value, and a filter on the
key opens only that folder (partition pruning).  Parquet's footer statistics
play the same role, more weakly, for an unpartitioned layout: a file whose
min/max range excludes the key can be skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.documents import write_table

FILE = "_metadata.file_path"


def write_by_key(docs: DataFrame, key: Column, key_name: str, target: str,
                 within: str = "tweet_id") -> DataFrame:
    """Write documents split into one folder per value of ``key``.

    Spark cannot partition by a nested field, so the key is lifted to a
    top-level column first.  Rows are dealt to tasks by ranges of the key and
    then of ``within``: a range touches few keys, so the number of files
    follows the data and not tasks times keys, and a key holding a third of
    the rows is still written by many tasks.
    """
    keyed = docs.withColumn(key_name, key).repartitionByRange(key_name, within)
    return write_table(keyed, target, partition_by=[key_name])


def lookup_report(spark: SparkSession, plain_path: str, by_key_path: str,
                  key: Column, key_name: str, value: str) -> DataFrame:
    """Rows read and matched by an exact lookup in each layout.

    ``rows_in_matching_files``: for the plain layout, rows of the files
    whose min/max statistics of the key admit the value (files a reader
    cannot skip); for the keyed layout, rows of the folders left after
    partition pruning.
    """
    plain = spark.read.parquet(plain_path)
    per_file = (plain.select(F.col(FILE).alias("f"), key.alias("k"))
                .groupBy("f").agg(F.count(F.lit(1)).alias("rows"),
                                  F.min("k").alias("lo"), F.max("k").alias("hi"),
                                  F.count_if(F.col("k") == value).alias("hits")))
    admits = (F.col("lo") <= value) & (F.col("hi") >= value)
    plain_row = per_file.agg(
        F.lit("plain").alias("layout"),
        F.coalesce(F.sum(F.when(admits, F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("rows_in_matching_files"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("rows_matched"))
    keyed = spark.read.parquet(by_key_path).where(F.col(key_name) == value)
    keyed_row = keyed.agg(
        F.lit(f"by_{key_name}").alias("layout"),
        F.count(F.lit(1)).alias("rows_in_matching_files"),
        F.count_if(key == value).alias("rows_matched"))
    return plain_row.unionByName(keyed_row)
