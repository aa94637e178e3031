"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads the whole table it is meant for
and returns one row per document, vector or piece, with the operator's
results reduced to ids, counts, digests and scores.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.language_id import identify_languages
from feedlens.llm.length_packing import pack_by_length
from feedlens.llm.license_scan import scan_licenses
from feedlens.llm.ngram_scoring import score_texts
from feedlens.llm.personal_data import KINDS, find_personal_data, spans_text
from feedlens.llm.quality_outliers import judge_quality
from feedlens.llm.sharding import assign_shards
from feedlens.llm.source_mixing import mix_sources
from feedlens.llm.text_dedup import near_duplicate_groups
from feedlens.llm.token_alignment import align_texts
from feedlens.llm.vector_dedup import near_duplicate_vectors
from feedlens.llm.word_tokens import decode_ids, encode_texts
from feedlens.session import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def byte_level_tokenizer(folder: str | None = None) -> str:
    """Content of the byte-level tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def word_tokenizer(folder: str | None = None) -> str:
    """Content of the lower-case word tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def piece_tokenizer(folder: str | None = None) -> bytes:
    """Content of the word-piece model in ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def id_part(id_col: str, parts: int) -> Column:
    """The id's part by the checksum of its digits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them."""
    return score_texts(documents(spark, data_dir), training=id_part("doc_id", 7) != 2)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    return identify_languages(documents(spark, data_dir), training=id_part("doc_id", 4) != 2)


def license_notices_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and span."""
    return scan_licenses(documents(spark, data_dir))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    return judge_quality(documents(spark, data_dir)).drop("text_hash")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(documents(spark, data_dir), shingle_words=2, threshold_pct=80)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with a checksum of their token ids."""
    packed = pack_by_length(documents(spark, data_dir), byte_level_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with a checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).withColumn("text_crc32", F.crc32(text.cast("binary")))
    return assign_shards(docs, 8, columns=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data by kind in each document, and where it stands."""
    found = find_personal_data(documents(spark, data_dir))

    def count(kind: int):
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture with weighted sources takes."""
    mixed = mix_sources(documents(spark, data_dir)).documents
    return mixed.withColumnRenamed("id", "doc_id").drop("source")


def documents_by_two_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common the matches are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return (align_texts(documents(spark, data_dir), byte_level_tokenizer(), piece_tokenizer(), groups=digest)
            .withColumnRenamed("groups", "groups_sha256"))


def documents_as_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word tokens of each document, with digests of their ids and of the text they decode to."""
    decoded = decode_ids(encode_texts(documents(spark, data_dir), word_tokenizer()), word_tokenizer())
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
