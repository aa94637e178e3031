from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm.jobs import documents
from tests.llm.plain import odd_documents


def stage(name, spark, docs):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, "")


def test_stages_in_turn(spark, small):
    docs = documents(spark, small)
    n = docs.count()
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(name, spark, docs)
        assert docs_after.columns == docs.columns
        docs = docs_after.persist()
        assert 0 < docs.count() <= (3 if name == "source mixing" else 1) * n
    texts = docs.select("text").collect()
    assert not any("@mail" in r.text for r in texts)
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    packed = stage("packing", spark, docs)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == docs.select("doc_id").distinct().count()


def test_a_unique_text_stays_though_its_id_also_names_a_copy(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (2, text + " more"), (2, "a text of its own that nothing else is like"), (3, text), (3, "another one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, stage("near duplicates", spark, docs).collect())) == sorted([rows[0], rows[2], rows[4]])


def test_every_stage_takes_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).persist()
    for name, _ in corpus_pipeline.STAGES:
        stage(name, spark, docs).write.format("noop").mode("overwrite").save()
        assert stage(name, spark, docs.limit(0)).count() == 0
    kept = [r.doc_id for r in stage("near duplicates", spark, docs).collect()]
    assert sorted(kept, key=str) == sorted([1, 2, 3, 4, None, 5, 6, 7, 8], key=str)
