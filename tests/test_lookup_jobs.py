import datetime

import pytest
from pyspark.sql import functions as F

from feedlens.operators import search
from feedlens.operators.phrases import texts_with_phrases
from feedlens.operators.spelling import one_edit_pairs
from feedlens.plans import documents, reviews, staging, text
from feedlens.sources.pages import open_page, store_pages
from tests.rows import assert_same


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_one_edit_pairs_equal_comparing_all_words(spark):
    searched = ["bag", "bags", "aab", "a", "ab", "lost", "x" * 40, "é", None]
    known = ["bag", "big", "bg", "abag", "bagss", "ab", "aaab", "ba", "b", "lots", "last", "x" * 41, "y" * 500,
             "", "a", "e", "😀", None]
    tables = (spark.createDataFrame([(w,) for w in words], "word string") for words in (searched, known))
    got = sorted(map(tuple, one_edit_pairs(*tables).collect()))
    assert got == sorted((a, b) for a in searched if a for b in known if b is not None and one_edit(a, b))


def test_no_searched_words_give_no_suggestions(spark):
    words = spark.createDataFrame([("bag",)], "word string")
    assert one_edit_pairs(words.limit(0), words).count() == 0
    assert one_edit_pairs(words, words.limit(0)).count() == 0


def test_spelling_suggestions_match_sql(spark, small, duck_small):
    assert_same(text.spelling_suggestions(spark, small), duck_small, text.SPELLING_SUGGESTIONS_SQL)


def test_phrases_are_found_inside_words_and_across_them(spark, tmp_path):
    texts = ["lost my baggage", "aaaa", "ag", "a\nb c", "", None, "the bag", "x😀y", "long " * 20_000 + "end"]
    phrases = ["bag", "ag", "a", "aaa", "my bag", "missing", "a\nb", "😀", "g e", "ng end", "", None]
    got = texts_with_phrases(spark.createDataFrame([(t,) for t in texts], "text string"),
                             spark.createDataFrame([(p,) for p in phrases], "phrase string"), str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted((p, t) for p in phrases if p for t in texts if t and p in t)


def test_phrases_are_found_whole_and_keep_the_row_of_their_text(spark, tmp_path):
    # Made-up posts: all hold every word of the phrase, one of them in its order; the long phrase passes all steps.
    texts = [(i, "baggage claim lost gate baggage lost") for i in range(50)] + [(50, "no baggage lost gate " + "ab" * 200)]
    phrases = spark.createDataFrame([("baggage lost gate",), ("ab" * 150,), ("ab" * 150 + "c",)], "phrase string")
    got = texts_with_phrases(spark.createDataFrame(texts, "id int, text string"), phrases, str(tmp_path))
    assert sorted((r.id, len(r.phrase)) for r in got.collect()) == [(50, 17), (50, 300)]
    assert got.columns == ["phrase", "id", "text"]


def test_phrase_mentions_equal_a_scan(spark, small):
    posts = [tuple(r) for r in staging.stored_documents(spark, small)
             .select("tweet_id", "text", "tweet_created").collect()]
    got = text.phrase_mentions(spark, small).collect()
    assert got and len({r.phrase for r in got}) == len(got)
    for row in got:
        hits = [(i, at) for i, t, at in posts if t is not None and row.phrase in t]
        assert row.posts == len({i for i, _ in hits})
        assert row.last_created == max((at for _, at in hits if at), default=None)


def test_pages_equal_skipping(spark, small):
    pages = documents.page_documents(spark, small)
    total = staging.stored_documents(spark, small).count()
    assert pages.count() == total
    for page in (1, 2, (total + 9) // 10):
        want = documents.paginate(spark, small, skip=10 * (page - 1), limit=10).collect()
        rows = open_page(pages, page).collect()
        assert [r.position for r in rows] == list(range(1, len(want) + 1))
        assert [tuple(r)[2:4] for r in rows] == [tuple(w)[:2] for w in want]


@pytest.mark.parametrize("rows", [0, 1, 7, 20])
def test_every_page_but_the_last_is_full(spark, tmp_path, rows):
    table = spark.range(rows).select("id", F.lit(None).cast("string").alias("page_note"))
    pages = store_pages(table, [F.desc("id")], [F.col("id"), F.col("page_note")], 5, str(tmp_path))
    got = sorted((r.page, r.position, r.id) for r in pages.collect())
    assert got == [(i // 5 + 1, i % 5 + 1, rows - 1 - i) for i in range(rows)]
    assert open_page(pages, 99).count() == 0


def test_backlog_history_matches_sql(spark, small, duck_small):
    history = reviews.backlog_history(spark, small)
    assert_same(history, duck_small, reviews.BACKLOG_HISTORY_SQL)
    assert all(isinstance(r.day, datetime.date) and r.backlog >= 0 for r in history.collect())


def test_requests_get_the_same_posts_by_shared_terms_and_by_all_postings(spark, tmp_path, monkeypatch):
    # Made-up posts and requests: equal scores, repeated words, terms no post has, and k of 0 and null.
    words = ["bag", "lost", "gate", "crew", "seat", "wifi", "meal", "delay", "home"]
    posts = [(i, " ".join(words[(i * j + j) % 9] for j in range(1, 2 + i % 8))) for i in range(120)] + [(500, None)]
    asked = ["bag", "lost bag", "gate crew seat", "zebra", "zebra bag", "the", "Seat wifi meal delay home lost",
             "bag lost gate crew seat wifi meal delay", None]
    requests = [(i, q, k) for i, (q, k) in enumerate((q, k) for q in asked for k in (None, 0, 1, 200))]
    index = search.build_index(spark.createDataFrame(posts, "tweet_id bigint, text string"), f"{tmp_path}/index")
    requests = spark.createDataFrame(requests, "request_id bigint, query_text string, k int")
    got = search.batch_search(index, requests, f"{tmp_path}/by-terms").collect()
    monkeypatch.setattr(search, "LONG_QUERY", 0)
    want = search.batch_search(index, requests, f"{tmp_path}/by-postings").collect()
    assert len(got) > 500 and sorted(got) == sorted(want)
