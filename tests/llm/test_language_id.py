from pyspark.sql import functions as F

from feedlens.llm.jobs import documents, document_languages
from feedlens.llm.language_id import identify_languages
from tests.llm.plain import odd_documents


def test_held_out_accuracy(spark, small):
    got = document_languages(spark, small).join(documents(spark, small), "doc_id").where("held_out")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 20 and right >= 0.97


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = identify_languages(docs, F.col("doc_id") < 8).collect()
    assert len(got) == docs.count()
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (2, 3, 4))
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got} <= {"en", "fr", "de", "und"}
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_distant_texts_are_not_accepted(spark):
    rows = [(i, f"the cat and the dog number {'abcdefghij'[i % 10]} went home", "en") for i in range(50)]
    rows += [(100, "кошка и собака пошли домой", None), (101, "the dog and the cat went home", None)]
    got = {r.doc_id: r.accepted for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True)).collect()}
    assert not got[100]
