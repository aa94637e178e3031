"""Language of texts by the nearest of several centroids per language.

A text is a TF-IDF vector of its three-byte grams (A-Z in lower case, bytes
that are no letters taken as spaces), hashed to a fixed number of places and
brought to length one.  Document frequencies come from all training texts.  Each
language's vectors are clustered into a few centroids, so that styles of one
language need not share one; a text gets the language of the centroid with the
highest cosine.  A text further from its centroid than nearly all of the
centroid's own texts is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.words import by_bytes
from feedlens.session import fresh_path

PLACES = 4096
CENTROIDS = 4
#: Training texts of a language that its centroids are fitted on.
SAMPLE = 1000
#: Share of a centroid's own texts that are further from it than accepted texts.
OUTSIDE = 0.005
UNKNOWN = "und"

_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 500

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of each text's hashed three-byte grams."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays(
        pa.array([0, len(texts)], pa.int32()), pc.fill_null(texts, "").cast(pa.binary())), b"")[0].as_py()
    letters = _LETTERS[np.frombuffer(joined, np.uint8)]
    row = np.repeat(np.arange(len(texts)), sizes)
    inside = row[2:] == row[:-2]
    grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    place = (grams * np.uint32(2654435769)) >> np.uint32(20)
    at = row[:-2] * PLACES + place
    return np.bincount(at[inside], minlength=len(texts) * PLACES).reshape(-1, PLACES)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield from by_bytes(batch.slice(start, _SLICE_ROWS), "text", _SLICE_BYTES)


def _unit_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(gram_counts(texts)).astype(np.float32) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, holding = 0, np.zeros(PLACES, np.int64)
    for part in _slices(batches):
        texts += part.num_rows
        holding += (gram_counts(part.column("text")) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(PLACES + 1)), pa.array(np.append(holding, texts))], names=["place", "texts"])


def cluster(vectors: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by spherical k-means, and each vector's centroid.

    The first centroid starts at the vectors' mean, each other at the vector
    furthest from those before it.
    """
    centroids = vectors.mean(axis=0, keepdims=True)
    centroids /= np.linalg.norm(centroids)
    while len(centroids) < min(number, len(vectors)):
        furthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack((centroids, vectors[furthest]))
    own = np.full(len(vectors), -1)
    fit = -1.0
    while True:
        cosines = vectors @ centroids.T
        new, total = cosines.argmax(axis=1), float(cosines.max(axis=1).sum())
        if (new == own).all() or total <= fit:
            return centroids, new
        own, fit = new, total
        for i in range(len(centroids)):
            if (own == i).any():
                mean = vectors[own == i].mean(axis=0)
                centroids[i] = mean / np.linalg.norm(mean)


def _centroids(idf: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = np.vstack([_unit_vectors(part.column("text"), idf) for part in _slices(table.to_batches())])
        vectors = vectors[np.linalg.norm(vectors, axis=1) > 0]
        if not len(vectors):
            return pa.table({"lang": pa.array([], pa.string()), "centroid": pa.array([], pa.binary()),
                             "least": pa.array([], pa.float64())})
        centroids, own = cluster(vectors, CENTROIDS)
        used = np.unique(own)
        least = [float(np.quantile(vectors[own == i] @ centroids[i], OUTSIDE)) for i in used]
        return pa.table({"lang": [table["lang"][0].as_py()] * len(used),
                         "centroid": [centroids[i].astype("<f4").tobytes() for i in used], "least": least})
    return run


def _predict(langs: list[str], centroids: np.ndarray, least: np.ndarray, idf: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            cosines = _unit_vectors(part.column("text"), idf) @ centroids.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
            letters = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("held_out"),
                 pa.array([langs[i] if x else UNKNOWN for i, x in zip(best, letters, strict=True)], pa.string()),
                 pa.array(np.where(letters, score, 0.0)), pa.array(letters & (score >= least[best]))],
                names=["id", "held_out", "lang_pred", "score", "accepted"])
    return run


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``(id_col, held_out, lang_pred, score, accepted)`` for every row of ``docs``.

    Learns from the texts and non-null languages where ``training`` holds.
    ``score`` is the cosine with the nearest centroid.  ``lang_pred`` is the
    nearest language even where ``accepted`` is false, but ``und``, with a score
    of 0, for a text that is null or holds no letter, and for all texts if there
    is nothing to learn from.  Centroids are fitted on at most ``SAMPLE`` texts
    of each language, chosen by a hash of their ids.  Repeated rows and null ids
    are like any other row; other columns are not read.
    """
    spark = docs.sparkSession
    trains = F.coalesce(training, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       trains.alias("trains"))
    learned = rows.where("trains and lang is not null and text is not null")
    frequencies = dict(
        learned.select("text").mapInArrow(_document_frequencies, "place long, texts long")
        .groupBy("place").agg(F.sum("texts")).collect())
    texts = frequencies.get(PLACES, 0)
    idf = np.array([np.log((1 + texts) / (1 + frequencies.get(i, 0))) + 1 for i in range(PLACES)], np.float32)

    path = fresh_path(spark, "language-sample")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    (learned.select("id", "lang").withColumn("place", F.row_number().over(order))
     .where(F.col("place") <= SAMPLE).select("id").distinct().write.parquet(path))
    sample = learned.join(spark.read.parquet(path), "id", "left_semi").select("id", "lang", "text")
    model = (sample.groupBy("lang").applyInArrow(_centroids(idf), "lang string, centroid binary, least double")
             .orderBy("lang", "centroid").collect())

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model))
    langs = [m.lang for m in model] or [UNKNOWN]
    centroids = np.array([np.frombuffer(m.centroid, "<f4") for m in model] or [np.zeros(PLACES, "f4")])
    least = np.array([m.least for m in model] or [0.0])
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.select("id", (~F.col("trains")).alias("held_out"), "text", has_letter.alias("has_letter")).mapInArrow(
        _predict(langs, centroids, least, idf),
        f"id {id_type}, held_out boolean, lang_pred string, score double, accepted boolean",
    ).withColumnRenamed("id", id_col)
