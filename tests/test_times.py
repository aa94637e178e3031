"""Creation-time parsing and calendar helpers, whatever the session zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.times import local_hour, parse_created, parse_offset, utc_day, zone_of

# Made-up creation times in the shapes exports use, valid and not.
TIMES = ["2024-03-01 10:00:00 -0800", "2024-03-01T10:00:00Z", "2024-03-01 10:00:00",
         "2024-02-30 10:00:00 +0000", "03/01/2024 10:00", "N/A", "", None,
         "2024-03-01 24:00:00 +0000", " 2024-03-01 10:00:00"]
WANT = [dt.datetime(2024, 3, 1, 18), dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 10),
        None, None, None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIMES], "s string").select(
            parse_created(F.col("s")).alias("ts"))
        rows = df.select(F.unix_seconds("ts").alias("u"), utc_day(F.col("ts")).alias("d"),
                         utc_day(F.col("ts"), parse_offset("-08:00")).alias("pst"),
                         local_hour(F.col("ts"), zone_of(F.lit("Eastern Time (US & Canada)")))
                         .alias("ny")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    assert [r["u"] for r in rows] == [None if w is None else int((w - epoch).total_seconds())
                                      for w in WANT]
    assert rows[0]["d"] == dt.date(2024, 3, 1) and rows[0]["pst"] == dt.date(2024, 3, 1)
    assert rows[0]["ny"] == 13


def test_local_hour_follows_daylight_saving(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 9, 17),), (dt.datetime(2024, 3, 11, 17),)],
                                 "ts timestamp")
    got = [r[0] for r in rows.select(local_hour(F.col("ts"), F.lit("America/New_York"))).collect()]
    assert got == [12, 13]


def test_offsets():
    assert [parse_offset(t) for t in ["-08:00", "+0530", "Z", "UTC", "+01"]] == \
        [-28800, 19800, 0, 0, 3600]


def test_a_trailing_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2024-03-01T10:00:00Z\n",), ("2024-03-01 10:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(parse_created(F.col("t"))).collect()] == [None, None]
