"""CSV files split among tasks, and columns matched by header."""

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from feedlens.session import fresh_path
from feedlens.sources.csv_records import csv_records, parsed


def write_file(spark, name, rows, end="\n"):
    folder = fresh_path(spark, "t-csv").removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end).writerows(rows)
    return folder


def made_up(n, seed=3):
    """Made-up fields whose quotes, commas and line breaks meet split borders everywhere."""
    rng = random.Random(seed)
    bits = ['"', ",", "\n", "\r\n", "a", "é", " ", '""', "word", "\n\n"]
    return [[str(i), "".join(rng.choice(bits) for _ in range(rng.randrange(12))), "x" * rng.randrange(30)] for i in range(n)]


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_records_survive_split_borders(spark, split_bytes):
    rows = [["id", "text", "tail"], *made_up(80)]
    folder = write_file(spark, "one.csv", rows, end="\r\n" if split_bytes == 97 else "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        found = parsed(csv_records(spark, folder), 3).select("header", "fields").collect()
        if split_bytes == 97:
            assert spark.read.text(folder).select(F.spark_partition_id()).distinct().count() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert sorted([x or "" for x in r.fields] for r in found) == sorted(rows)
    assert [r.fields for r in found if r.header] == [rows[0]]
