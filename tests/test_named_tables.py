"""Named tables, changes that later readers see, and the nightly refresh."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators.mutations import updated, with_sparse_updates, with_updates
from feedlens.plans import documents, nightly, staging
from feedlens.session import fresh_path
from feedlens.sources.named_table import NamedTable
from feedlens.sources.tables import read_table
from tests.rows import spark_rows


def write(rows):
    return lambda target: rows.write.parquet(target)


def test_a_change_is_visible_only_once_it_is_complete(spark):
    folder = fresh_path(spark, "t-named")
    table = NamedTable(spark, folder, "numbers")
    with pytest.raises(LookupError):
        table.read()
    table.replace(write(spark.range(5)))
    opened = table.read()

    def stopped(target):
        spark.range(99).write.parquet(target)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.replace(stopped)
    assert NamedTable(spark, folder, "numbers").read().count() == 5
    table.change(lambda now, target: now.where("id > 2").write.parquet(target))
    assert sorted(r.id for r in NamedTable(spark.newSession(), folder, "numbers").read().collect()) == [3, 4]
    assert opened.count() == 5


def test_a_second_writer_is_noticed(spark):
    table = NamedTable(spark, fresh_path(spark, "t-named"), "numbers")
    table.replace(write(spark.range(1)))

    def overtaken(now, target):
        table.replace(write(spark.range(2)))
        now.write.parquet(target)

    with pytest.raises(RuntimeError):
        table.change(overtaken)
    assert table.read().count() == 2


def test_curated_documents_hold_all_four_changes(spark):
    # made-up posts, one for each case that a change decides on
    rows = [(1, "Virgin America", "negative", 0.9, 1), (2, "Virgin America", "negative", 0.9, 1),
            (3, "United", "positive", 0.5, None), (4, "United", "positive", 0.4, 7), (5, "Delta", "neutral", 0.3, 1),
            (6, "Delta", "neutral", 0.8, 1), (7, "Delta", "neutral", None, 1)]
    posts = spark.createDataFrame(rows, "tweet_id long, airline string, airline_sentiment string, "
                                        "airline_sentiment_confidence double, retweet_count long")
    folder = fresh_path(spark, "t-curated")
    for _ in range(2):
        documents.curate(NamedTable(spark, folder, "docs"), posts)
        got = NamedTable(spark, folder, "docs").read().orderBy("tweet_id")
        assert [(r.tweet_id, r.retweet_count, r.is_reviewed, r.action_taken) for r in got.collect()] == [
            (1, 1.0, True, "Pending"), (2, 1.0, None, None), (3, 5.0, None, None), (7, 1.0, None, None)]


def test_nights_in_any_order_give_the_documents_of_all_deliveries(spark, small):
    tables = [read_table(spark, small, name) for name in ("tweets_raw", "tweet_reviews", "retweet_counts")]
    docs = staging.stored_documents(spark, small)
    want = with_updates(docs, documents.latest_reviews(tables[1]), "tweet_id", nightly.review_assignments())
    want = with_updates(want, documents.latest_counts(tables[2]), "tweet_id", nightly.count_assignments())
    for nights, keys in (((0, 1, 1, 2, 3), ("tweet_id", "review_id", "obs_id")), ((2, 0, 2, 1), ("tweet_id",) * 3)):
        store = nightly.NightlyDocuments(spark, fresh_path(spark, "t-nightly"))
        parts = len(set(nights))
        for night in nights:
            store.refresh(str(night), *(t.where(F.pmod(F.col(k), F.lit(parts)) == night) for t, k in zip(tables, keys)))
        got = store.documents.read()
        assert got.columns == want.columns
        assert got.select("_row_id").distinct().count() == got.count()
        assert spark_rows(got.drop("_row_id")) == spark_rows(want.drop("_row_id"))


def test_sparse_updates_set_what_joined_updates_set(spark):
    # made-up documents: a repeated key, null keys and keys without an update
    docs = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, None), (None, 3.0), *((k, 0.5) for k in range(5, 60))],
                                 "tweet_id long, n double")
    counts = spark.createDataFrame([(1, 9), (5, None), (99, 4)], "tweet_id long, n long")
    notes = spark.createDataFrame([(2, "seen"), (5, None), (6, "x")], "tweet_id long, note string")
    of_counts, of_notes = {"n": updated("n").cast("double")}, {"note": updated("note")}
    want = with_updates(with_updates(docs, counts, "tweet_id", of_counts), notes, "tweet_id", of_notes)
    got = with_sparse_updates(docs, [(counts, of_counts), (notes, of_notes)], "tweet_id", fresh_path(spark, "t-keys"))
    assert got.dtypes == want.dtypes
    assert spark_rows(got) == spark_rows(want)
