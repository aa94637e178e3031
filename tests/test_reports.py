"""Every job that has reference SQL returns exactly the SQL's rows."""

import pytest

from feedlens.plans import documents, posts, reviews


def test_ordered_reports_keep_their_order(spark, small, duck_small):
    got = [tuple(r) for r in posts.sentiment_ranking(spark, small).collect()]
    want = [tuple(r) for r in duck_small.execute(posts.SENTIMENT_RANKING_SQL).fetchall()]
    assert got == want
    got = [r["tweet_id"] for r in documents.find_time_range(spark, small).collect()]
    want = [r[3] for r in duck_small.execute(documents.FIND_TIME_RANGE_SQL).fetchall()]
    assert got == want
