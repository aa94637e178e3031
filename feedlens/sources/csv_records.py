"""Headed CSV files of any size, read by many tasks and matched by column name.

A quoted field may hold line breaks, so a line is not always a record, and a
task that starts in the middle of a file can't tell which it has.  The number
of quotes before it can: a line starts a record exactly if that number is even.
Spark reads the lines of all files in parallel; counting quotes per input split
gives each split's state at its start.  A record that crosses into the next
split leaves a fragment in both, and fragments are put together at the end.

Each file's header says which column a value belongs to.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import fresh_path

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_RECORD = "path string, block long, header boolean, continues boolean, open boolean, record string"

#: How fields are quoted: double quotes, doubled inside, with line breaks kept.
QUOTING = {"quote": '"', "escape": '"', "multiLine": "true"}


def _records(starts_quoted: set[tuple[str, int]]):
    """Join the lines of each input split into records.

    ``continues`` marks text whose record began in an earlier split, ``open``
    text whose record goes on in the next one.
    """
    names = [field.split()[0] for field in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, header, quoted, continues = None, False, False, False
        lines: list[str] = []
        rows: list[tuple] = []
        for batch in batches:
            odd = pc.bit_wise_and(pc.count_substring(batch.column("value"), '"'), 1).to_pylist()
            for *where, line, flips in zip(*(batch.column(c).to_pylist() for c in ("path", "block", "value")), odd):
                if where != split:
                    if lines:
                        rows.append((*split, header, continues, True, "\n".join(lines)))
                        lines = []
                    split, header = where, where[1] == 0
                    quoted = continues = tuple(where) in starts_quoted
                lines.append(line)
                quoted ^= bool(flips)
                if not quoted:
                    rows.append((*split, header, continues, False, "\n".join(lines)))
                    lines, header, continues = [], False, False
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*split, header, continues, True, "\n".join(lines))],
                                             names=names)
    return run


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(path, header, record)`` for every record of the CSV files at ``path``, stored once.

    ``header`` marks the first record of each file.  Line breaks within quotes
    are kept as they are, those that end a record are removed, and blank lines
    are left out.  A missing path raises.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value"))
    quotes = lines.groupBy("path", "block").agg(
        F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # at most one entry per input split, and only for splits that start inside a quoted field
    starts_quoted = {(r.path, r.block) for r in quotes.withColumn("n", F.sum("n").over(before)).where("n % 2 = 1").collect()}

    target = fresh_path(spark, "csv-records")
    lines.mapInArrow(_records(starts_quoted), _RECORD).write.option("compression", "zstd").parquet(target)
    found = spark.read.parquet(target)
    whole = found.where("not continues and not open").select("path", "header", "record")
    order = Window.partitionBy("path").orderBy("block", F.col("continues").desc())
    joined = (found.where("continues or open")
              .withColumn("n", F.sum((~F.col("continues")).cast("long")).over(order))
              .groupBy("path", "n").agg(F.max("header").alias("header"),
                                        F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"))
              .select("path", "header", F.array_join("parts.record", "\n").alias("record")))
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", "\r$", "")).where("record <> ''")


def parsed(records: DataFrame, n_fields: int) -> DataFrame:
    """Add ``fields``, the record's first ``n_fields`` fields as text; missing ones are NULL."""
    schema = ", ".join(f"c{i} string" for i in range(n_fields))
    row = F.from_csv("record", schema, QUOTING)
    return records.withColumn("row", row).withColumn("fields", F.array(*(F.col(f"row.c{i}") for i in range(n_fields))))


def _typed(values: DataFrame) -> DataFrame:
    """Give each text column the one type that all its values have."""
    def all_match(name: str, pattern: str, dtype: str):
        c = F.col(f"`{name}`")
        return F.coalesce(F.bool_and(F.when(c.isNotNull(), c.rlike(pattern) & c.try_cast(dtype).isNotNull())), F.lit(False))

    names = values.columns
    fits = values.agg(*(all_match(n, p, t).alias(f"{t}{i}") for i, n in enumerate(names)
                        for p, t in ((WHOLE_NUMBER, "bigint"), (NUMBER, "double")))).first()
    types = ["bigint" if fits[f"bigint{i}"] else "double" if fits[f"double{i}"] else "string" for i in range(len(names))]
    return values.select(*(F.col(f"`{n}`").cast(t).alias(n) for n, t in zip(names, types)))


def read_headed_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...]) -> DataFrame:
    """Rows of headed CSV files without a schema, whatever the order of their columns.

    A value belongs to the column that its own file's header names; a column
    that a file lacks is NULL there.  Columns come in the order of the first
    file by path, then those that only later files have.  Null tokens become
    NULL before types are chosen: bigint if all values of a column in all files
    are whole numbers, double if all are numbers, else string, also for a column
    without values.  A missing path raises, and so does a header that names a
    column twice.
    """
    records = csv_records(spark, path)
    # one row per distinct header, however many files share it
    headers = [(r.record, next(csv.reader([r.record.removeprefix("\ufeff")])))
               for r in records.where("header").groupBy("record").agg(F.min("path").alias("first")).orderBy("first").collect()]
    for text, found in headers:
        if len(set(found)) < len(found):
            raise ValueError(f"a column is named twice in the header {text!r}")
    names = list(dict.fromkeys(name for _, found in headers for name in found))
    places = spark.createDataFrame([(text, [found.index(n) if n in found else None for n in names]) for text, found in headers],
                                   "record string, places array<int>")
    files = records.where("header").join(F.broadcast(places), "record").select("path", "places")
    rows = parsed(records.where("not header").join(files, "path"), max((len(f) for _, f in headers), default=1))
    target = fresh_path(spark, "csv-values")
    values = [F.get("fields", F.col("places")[i]) for i in range(len(names))]
    (rows.select(*(F.when(~v.isin(*null_tokens), v).alias(n) for v, n in zip(values, names)))
     .write.option("compression", "zstd").parquet(target))
    return _typed(spark.read.parquet(target))
