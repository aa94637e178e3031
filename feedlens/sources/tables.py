"""Reading the input tables.

Every reader turns floating-point NaN into SQL NULL on entry: the exports
mark missing numbers either way, and Spark would otherwise treat NaN as a
value (``NaN > 0.9`` is true in Spark).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import table_path


def nan_as_null(c: Column) -> Column:
    """NaN becomes NULL; every other value is unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column."""
    floats = {f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.select(*[
        nan_as_null(F.col(f"`{c}`")).cast(df.schema[c].dataType).alias(c)
        if c in floats else F.col(f"`{c}`")
        for c in df.columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder, NaN read as NULL."""
    return nan_to_null(spark.read.parquet(table_path(base_dir, name)))
