"""Quantiles, profiles, sketches, near duplicates and models against
brute-force results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import models, similarity
from feedlens.operators.quantiles import exact_order_statistics
from feedlens.session import fresh_path
from tests import brute


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    values = [rng.choice([None, float("nan"), rng.random() * 100, float(rng.randint(0, 5))])
              for _ in range(3000)] + [None]
    df = spark.createDataFrame([(v, 7) for v in values], "x double, c int")
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    for kwargs in ({}, {"max_values": 10, "accuracy": 100}):
        got = exact_order_statistics(df.select(F.nanvl("x", F.lit(None)).alias("x"), "c"),
                                     {"x": probs, "c": [0.5]}, **kwargs)
        assert [got["x"][p] for p in probs] == pytest.approx(list(np.quantile(clean, probs)))
        assert got["c"][0.5] == 7


def test_exact_quantiles_beside_a_value_held_by_most_rows(spark):
    values = [0.0] * 3000 + [i / 7 for i in range(1, 400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.5, 0.88, 0.89, 0.95, 1.0]
    got = exact_order_statistics(df, {"x": probs}, max_values=5, accuracy=50)
    assert [got["x"][p] for p in probs] == pytest.approx(list(np.quantile(np.array(values), probs)))


def test_topics_of_a_document_are_inferred_once(spark):
    # Made-up posts for the test.
    docs = spark.createDataFrame([(i, "lost baggage again" if i % 2 else "friendly crew today") for i in range(20)],
                                 "tweet_id bigint, text string")
    assigned = models.assign_topics(models.fit_topics(docs, k=2, min_df=1, max_iter=2), docs)
    assert assigned.count() == 20
    # a filter on the topic must not infer it a second time
    plan = assigned.where("topic >= 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(text#") == 1


def test_near_copies_of_all_sizes_are_found(spark):
    # Made-up texts: growing runs of words, each also with one word changed at its end.
    words = [f"w{i}" for i in range(70)]
    rows = [" ".join(words[:n] + extra) for n in range(1, 70) for extra in ([], ["x"])]
    texts = similarity.distinct_texts(spark.createDataFrame([(r,) for r in rows], "text string"),
                                      fresh_path(spark, "sizes"))
    sets = {r: {tuple(r.split()[i:i + 3]) for i in range(max(1, len(r.split()) - 2))} for r in rows}
    for t in (0.5, 0.8):
        want = {(a, b) for a in rows for b in rows if a < b and len(sets[a] & sets[b]) >= t * len(sets[a] | sets[b])}
        assert {(r.text_a, r.text_b) for r in similarity.near_duplicate_pairs(texts, t).collect()} == want
    # a shared run of words files no two texts together unless they are near copies
    keys = similarity.prefix_keys(texts, 0.8)
    assert keys.groupBy("longer", "lo", "hi", "key").count().agg(F.max("count")).first()[0] <= 3


def test_texts_without_common_shingles_are_not_filed(spark):
    # Made-up texts: only the last two share shingles, enough of them to be near copies.
    rows = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(5)]
    rows += [rows[0].replace("w0", "z"), rows[0].replace("w0", "z") + " end"]
    texts = similarity.distinct_texts(spark.createDataFrame([(r,) for r in rows], "text string"),
                                      fresh_path(spark, "texts"))
    filed = similarity.prefix_keys(texts, 0.8).join(texts.select("text_id", "text"), "text_id")
    assert {r.text for r in filed.select("text").distinct().collect()} == set(rows[-2:])
    assert [(r.text_a, r.text_b) for r in similarity.near_duplicate_pairs(texts).collect()] == [tuple(rows[-2:])]
