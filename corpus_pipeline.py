"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is
written before the next stage reads it.  All but the last return documents with
the columns they got.  Rows that repeat an id are told apart by their text
where a stage judges texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.jobs import byte_level_tokenizer, documents
from feedlens.llm.length_packing import pack_by_length
from feedlens.llm.personal_data import find_personal_data, masked
from feedlens.llm.quality_outliers import judge_quality
from feedlens.llm.source_mixing import mix_sources, n_words
from feedlens.llm.text_dedup import near_duplicate_groups
from feedlens.session import fresh_path


def _same_text(verdicts: str) -> Column:
    """Whether a document, aliased ``d``, and a row of ``verdicts`` have the same id and text."""
    return (F.col("d.doc_id").eqNullSafe(F.col(f"{verdicts}.doc_id"))
            & (F.xxhash64("d.text") == F.col(f"{verdicts}.text_hash")))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = judge_quality(docs).where(~F.col("kept")).select("doc_id", "text_hash").distinct()
    return docs.alias("d").join(rejected.alias("rejected"), _same_text("rejected"), "left_anti")


def _text_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as ``row``, and a ``text_id``: the document's id, or another for further texts of the same id."""
    text_hash = F.xxhash64("text")
    path = fresh_path(spark, "shared-ids")
    (docs.groupBy("doc_id").agg(F.min(text_hash).alias("first"), F.max(text_hash).alias("last"))
     .where(F.col("first") < F.col("last")).select(F.col("doc_id").alias("shared"), "first").write.parquet(path))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"),
                       text_hash.alias("text_hash"))
    # above usual ids, so that these stay the ones that groups are named by
    other = F.xxhash64("id", "text_hash").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return rows.join(spark.read.parquet(path), F.col("id") == F.col("shared"), "left").select(
        "row", F.when(F.col("text_hash") > F.col("first"), other).otherwise(F.col("id")).alias("text_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs.

    Of rows with the same id and text one stays; a row without an id always does.
    """
    rows = _text_ids(spark, docs)
    texts = rows.select("text_id", F.col("row.text").alias("text"))
    copies = near_duplicate_groups(texts, "text_id").where(~F.col("kept")).select("text_id").distinct()
    repeat = F.row_number().over(Window.partitionBy("text_id", F.xxhash64("row.text")).orderBy(F.lit(0)))
    return (rows.join(copies, "text_id", "left_anti").select("row", repeat.alias("repeat"))
            .where((F.col("repeat") == 1) | F.col("row.doc_id").isNull()).select("row.*"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind."""
    found = (find_personal_data(docs).where(F.size("spans") > 0)
             .select("doc_id", "text_hash", "spans").distinct())
    text = F.when(F.col("found.spans").isNotNull(), masked(F.col("d.text"), F.col("found.spans")))
    return (docs.alias("d").join(found.alias("found"), _same_text("found"), "left")
            .select(F.struct("d.*").alias("row"), text.alias("masked"))
            .select(*(F.col(f"row.{c}") if c not in ("text", "n_chars") else F.coalesce(
                F.col("masked") if c == "text" else F.length("masked").cast("long"), F.col(f"row.{c}")).alias(c)
                for c in docs.columns)))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them, to the nearest whole number.

    Texts without words are in no mixture.
    """
    taken = (mix_sources(docs).documents.where("size > 0").groupBy("id", "source", "size")
             .agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("times")).where("times > 0"))
    same = (F.col("d.doc_id").eqNullSafe(F.col("taken.id")) & F.col("d.source").eqNullSafe(F.col("taken.source"))
            & (n_words(F.col("d.text")) == F.col("taken.size")))
    return (docs.alias("d").join(taken.alias("taken"), same)
            .select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), F.col("taken.times"))))
            .select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of up to 1024 token ids, each from one document."""
    return pack_by_length(docs, byte_level_tokenizer())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
