"""Grouped counts, rankings and summaries.

All of these are single ``groupBy`` or window plans: Spark combines counts
map-side before the shuffle, so a key holding a third of all rows costs one
partial count per input partition, not a third of the data in one task.
Per-group top-k uses ``row_number`` under a rank filter, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle and a final one after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`") if "." not in name else F.col(name)


def value_counts(df: DataFrame, column: str | Column, *, name: str = "value",
                 count_name: str = "n", drop_null: bool = True,
                 limit: int | None = None, ordered: bool = True) -> DataFrame:
    """Rows per distinct value, most frequent first, ties by value.

    ``limit=None`` keeps every value; ``limit=0`` keeps none.
    """
    key = _c(column) if isinstance(column, str) else column
    out = df.select(key.alias(name))
    if drop_null:
        out = out.where(F.col(name).isNotNull())
    out = out.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
    if ordered or limit is not None:
        out = out.orderBy(F.desc(count_name), F.asc_nulls_first(name))
    if limit is not None:
        out = out.limit(limit)
    return out


def group_counts(df: DataFrame, columns: dict[str, Column],
                 count_name: str = "n") -> DataFrame:
    """Rows per combination of values that occurs (NULL is a value)."""
    return (df.select(*[c.alias(n) for n, c in columns.items()])
            .groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column],
                    n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1."""
    w = Window.partitionBy(*[_c(g) for g in group]).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n))


def top_n(df: DataFrame, order: list[Column], n: int | None,
          skip: int = 0) -> DataFrame:
    """Global top-n (after skipping ``skip`` rows) under a total order."""
    out = df.orderBy(*order)
    if skip:
        out = out.offset(skip)
    if n is not None:
        out = out.limit(n)
    return out


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample stddev, min and max of one column, as numbers."""
    v = _c(column).cast("double")
    return df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                  F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"),
                  F.max(v).alias("max"))


def bucket_label(value: Column, edges: list[tuple[float, float, str]],
                 other: str) -> Column:
    """Label of the half-open interval ``[lo, hi)`` holding ``value``.

    NULL, NaN and values in no interval get ``other``.
    """
    expr = None
    for lo, hi, label in edges:
        cond = (value >= F.lit(lo)) & (value < F.lit(hi)) & ~F.isnan(value)
        expr = F.when(cond, F.lit(label)) if expr is None \
            else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(other)), F.lit(other))


def sorted_distinct_with_nulls(c: Column) -> Column:
    """Distinct values of a group, ascending, a NULL kept first.

    ``collect_set`` drops NULLs; wrapping each value in a record keeps them,
    and records sort NULL first.
    """
    return F.transform(F.array_sort(F.collect_set(F.struct(c.alias("v")))),
                       lambda s: s["v"])


def wide_counts(df: DataFrame, row: str, column: str, values: list[str],
                other: str = "other") -> DataFrame:
    """Rows per ``row`` value with one count column per listed ``column``
    value, plus ``other`` for the rest (NULL included); missing counts are 0.

    The listed values make the pivot a single aggregation: Spark needs no
    extra pass to discover them.
    """
    counts = [F.count_if(F.col(column) == v).alias(v) for v in values]
    listed = F.coalesce(F.col(column).isin(*values), F.lit(False))
    return df.groupBy(row).agg(*counts, F.count_if(~listed).alias(other))
