"""CSV exports, staged CSV, incremental loads and keyed layouts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import fresh_path
from feedlens.sources.incremental import IncrementalTable

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("at", T.TimestampType()),
])

# Made-up values for the test: quotes, commas, CRLF, tabs, no-break spaces,
# edge spaces, emoji, an empty string and NULLs.
ROWS = [
    (1, 'He said "hi", then left', 1.5, dt.datetime(2024, 3, 1, 10, 0, 0)),
    (2, "line one\r\nline two\tend", None, None),
    (3, "  spaced out  ", 0.0, dt.datetime(2024, 3, 2, 23, 59, 59)),
    (4, "", 2.0, dt.datetime(2024, 3, 3, 0, 0, 0)),
    (5, None, -1.0, dt.datetime(2024, 3, 4, 12, 30, 0)),
    (6, "emoji 😀 é", 3.25, dt.datetime(2024, 3, 5, 6, 0, 0)),
]


def test_incremental_loads_store_each_row_once(spark):
    schema = "id bigint, v double, s string"
    # Made-up exports: a repeat inside one export, a repeat across exports,
    # NaN against NULL, and two versions of one id.
    a = spark.createDataFrame([(1, 1.0, "x"), (1, 1.0, "x"), (2, float("nan"), None)], schema)
    b = spark.createDataFrame([(2, None, None), (3, 3.0, "y"), (3, 3.5, "y")], schema)
    c = spark.createDataFrame([(4, 4.0, "z")], schema)
    table = IncrementalTable(spark, fresh_path(spark, "t-incremental"))
    assert table.load("a", a)
    # A stop while loading b: half of it written, the ledger never told.
    b.limit(1).write.mode("overwrite").parquet(f"{table.rows_path}/export=b")
    assert not table.load("a", a)
    table.load_all([("a", a), ("b", b), ("c", c)])
    assert table.load("a", a, force=True)
    rows = sorted(tuple(r) for r in table.rows().select("id", "v", "s").collect())
    assert rows == [(1, 1.0, "x"), (2, None, None), (3, 3.0, "y"), (3, 3.5, "y"), (4, 4.0, "z")]
    assert table.done() == {"a", "b", "c"}


def test_keyed_layout_reads_only_the_matching_folder(spark):
    from feedlens.sources.documents import write_table
    from feedlens.sources.layout import lookup_report, write_by_key
    docs = spark.createDataFrame(
        [(i, {"name": ["A", "B", "C"][i % 3]}) for i in range(30)],
        "tweet_id bigint, airline_info struct<name:string>")
    plain, keyed = fresh_path(spark, "t-plain"), fresh_path(spark, "t-keyed")
    write_table(docs.repartition(3), plain)
    write_by_key(docs, F.col("airline_info.name"), "airline", keyed)
    rows = {r["layout"]: (r["rows_in_matching_files"], r["rows_matched"]) for r in
            lookup_report(spark, plain, keyed, F.col("airline_info.name"), "airline", "B").collect()}
    assert rows["by_airline"] == (10, 10)
    assert rows["plain"][1] == 10 and rows["plain"][0] >= 10


def test_incremental_ids_and_times_keep_every_digit(spark):
    first, second = (spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 0, 0, us),)], "t timestamp") for us in (1, 2))
    table = IncrementalTable(spark, fresh_path(spark, "t-incremental"))
    assert table.load("01", first) and table.load("1", second)
    assert table.done() == {"01", "1"}
    assert table.rows().count() == 2


def test_incremental_rows_that_nothing_repeats_stay_in_place(spark):
    export = spark.range(0, 400, 1, 4).selectExpr("id", "cast(id as string) as s")
    table = IncrementalTable(spark, fresh_path(spark, "t-incremental"))
    assert table.load("a", export.union(export.where("id = 7")))
    per_file = table.rows().groupBy(F.input_file_name().alias("f")).agg(F.count("*").alias("n")).collect()
    assert sorted(r.n for r in per_file)[-3:] == [100, 100, 100]  # one file for each task that read rows
    assert table.load("b", export.selectExpr("id + 399 as id", "cast(id + 399 as string) as s"))
    assert sorted(r.id for r in table.rows().collect()) == list(range(799))
