"""A table stored in numbered pages, so that any page opens at the same cost.

Skipping to a deep page of a sorted query sorts and drops all rows before it.
Here the rows are sorted once, over many tasks: each task numbers the rows of
its own range, and the ranges' row counts tell where each begins.  The stored
pages lie in page order, so a filter on the page number reads only the part of
a file whose statistics hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.sources.documents import write_table


def store_pages(rows: DataFrame, order: list[Column], columns: list[Column], page_size: int,
                folder: str) -> DataFrame:
    """``page`` and ``position``, both from 1, and ``columns`` of every row, stored under ``folder``.

    ``order`` must be total: rows equal in all of it could be numbered in
    either order.  Every page but the last is full.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the low 33 bits of the id count the rows of a task, the others name the task
    row_id = F.monotonically_increasing_id()
    ranges = write_table(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .select(*columns, row_id.alias("_row"))
        .withColumn("_range", F.shiftright("_row", 33)), f"{folder}/ranges")
    # one row for each range
    before = F.sum("rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("rows"))
              .select("_range", F.coalesce(before, F.lit(0)).alias("_start")))
    number = F.col("_start") + F.col("_row").bitwiseAND(F.lit(2**33 - 1))
    names = [c for c in ranges.columns if c not in ("_row", "_range")]
    return write_table(
        ranges.join(F.broadcast(starts), "_range")
        .select(F.floor(number / page_size + 1).alias("page"),
                (number % page_size + 1).cast("int").alias("position"), *names)
        .sortWithinPartitions("page", "position"), f"{folder}/pages")


def open_page(pages: DataFrame, page: int) -> DataFrame:
    """The rows of one stored page in their order; none for a page that does not exist."""
    return pages.where(F.col("page") == page).orderBy("position")
