"""Search, term statistics and text cleaning against plain-Python versions."""

import pytest
from pyspark.sql import functions as F

from feedlens.functions.text import _porter_step1_sql, analyzed_terms, clean_text
from feedlens.operators.search import query_terms
from feedlens.plans import staging, text
from tests import brute

STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agree", "plastered": "plaster", "bled": "bled",
    "motoring": "motor", "sing": "sing", "conflated": "conflate", "troubled": "trouble",
    "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss",
    "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky",
}


def test_porter_step1_textbook_examples(spark):
    words = " ".join(STEMS)
    got = spark.createDataFrame([(words,)], "t string").select(analyzed_terms("t")).first()[0]
    assert got == list(STEMS.values())
    assert [brute.porter_step1(w) for w in STEMS] == list(STEMS.values())


def test_analyser_matches_python_on_odd_words(spark):
    # Made-up words that exercise y as vowel and consonant, doubles and digits.
    words = ["yyyy", "syzygy", "crying", "played", "buzzing", "agreeing", "need", "x1ing",
             "ied", "sses", "bbbed", "ies", "yes", "toyed", "cafés", "don't", "I'm", "2024s"]
    rows = [(w,) for w in words]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(analyzed_terms("t")).collect()]
    assert got == [brute.analyse(w) for w in words]


def test_clean_text_normalises(spark):
    # Made-up posts for the test.
    rows = [("@AA_x1 Thanks!! so\tmuch\r\n#great http://x.co/y www.z",),
            ("HTTP://UP.CASE stays",), (None,), ("   ",), ("émoji 😀 ok",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(clean_text(F.col("t"))).collect()]
    assert got == ["thanks so much", "httpupcase stays", None, "", "moji ok"]


@pytest.fixture(scope="module")
def documents(spark, small):
    rows = staging.cleaned_posts(spark, small).groupBy("tweet_id").agg(F.min("text")).collect()
    return {r[0]: r[1] for r in rows}


def test_postings_match_python(spark, small, documents):
    got = {tuple(r) for r in text.text_postings(spark, small).collect()}
    assert got == brute.postings(documents)


def test_postings_written_sorted_by_term(spark, small):
    postings = staging.search_index(spark, small).postings
    files = sorted({r[0] for r in postings.select("_metadata.file_path").distinct().collect()})
    ranges = []
    for f in files:
        keys = [(r["term"], r["tweet_id"]) for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("query", ["baggage lost", "Delayed FLIGHTS again", "the of and"])
def test_bm25_matches_python(spark, small, documents, query):
    got = [(r["tweet_id"], r["score"]) for r in text.text_search(spark, small, query, 10).collect()]
    want = brute.bm25(documents, query, 10)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[1] for g in got] == pytest.approx([w[1] for w in want])


def test_batch_search_agrees_with_single_search(spark, small):
    requests = spark.createDataFrame(
        [(1, "baggage lost", None), (2, "lost baggage", 3), (3, "!!!", 5), (4, "delay", 0),
         (5, "Delay", 2)], "request_id bigint, query_text string, k int")
    from feedlens.operators.search import batch_search
    from feedlens.session import fresh_path
    got = batch_search(staging.search_index(spark, small), requests, fresh_path(spark, "t-bs"))
    rows = sorted(tuple(r) for r in got.collect())
    one = [(r["tweet_id"], r["score"]) for r in text.text_search(spark, small, "baggage lost", 10).collect()]
    assert [r[2] for r in rows if r[0] == 1] == [t for t, _ in one]
    assert [r[3] for r in rows if r[0] == 1] == pytest.approx([s for _, s in one])
    assert [r[2] for r in rows if r[0] == 2] == [t for t, _ in one[:3]]
    assert not [r for r in rows if r[0] in (3, 4)]
    assert [r[1] for r in rows if r[0] == 5] == [1, 2]
    assert query_terms(spark, "The LOST bags") == ["bag", "lost"]


@pytest.fixture(scope="module")
def texts(spark, small):
    return [r[0] for r in staging.cleaned_posts(spark, small).where("text is not null")
            .select("text").collect()]


def test_word_frequencies_match_python(spark, small, texts):
    got = [(r["term"], r["n"], r["weight"]) for r in
           text.word_frequencies(spark, small).orderBy(F.desc("n"), "term").collect()]
    want = brute.word_frequencies(texts)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_collocations_match_python(spark, small, texts):
    got = {r["phrase"]: (r["n"], r["score"]) for r in text.word_collocations(spark, small).collect()}
    want = brute.collocations(texts)
    assert set(got) == set(want)
    for phrase, (n, score) in want.items():
        assert got[phrase][0] == n
        assert got[phrase][1] == pytest.approx(score)


def test_words_lose_the_occurrences_of_their_phrases(spark):
    from feedlens.operators.terms import words_and_phrases

    texts = ["lost bags"] * 40 + ["bag"] * 50 + ["lost", "seat"] + ["gate"] * 40
    rows = words_and_phrases(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [tuple(r) for r in rows] == [("bag", 50, 1.0), ("gate", 40, 0.8), ("lost bags", 40, 0.8),
                                        ("lost", 1, 0.02), ("seat", 1, 0.02)]


def test_equal_posts_rank_by_id(spark, tmp_path):
    from feedlens.operators.search import batch_search, build_index, search

    docs = spark.createDataFrame([(i, "lost baggage delayed flight") for i in range(40)]
                                 + [(i, "thanks crew") for i in range(40, 90)], "tweet_id long, text string")
    index = build_index(docs.repartition(7), str(tmp_path / "index"))
    requests = spark.createDataFrame([(1, "flight baggage lost", 5)], "request_id long, query_text string, k int")
    got = batch_search(index, requests, str(tmp_path / "work")).orderBy("rank").collect()
    assert [r.tweet_id for r in got] == [0, 1, 2, 3, 4]
    assert [r.tweet_id for r in search(index, "flight baggage lost", 5).collect()] == [0, 1, 2, 3, 4]


def test_words_that_no_rule_changes_skip_the_rules(spark):
    # Every rule would fail on these made-up words, were it asked for them.
    sql = _porter_step1_sql("array('seat', 'crew')").replace("named_struct('w', t,", "named_struct('w', raise_error(t),")
    assert spark.sql(f"SELECT {sql}").first()[0] == ["seat", "crew"]
