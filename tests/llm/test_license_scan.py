from feedlens.llm.license_scan import NOTICES, align, default_templates, scan_licenses
from tests.llm.plain import odd_documents


def test_every_notice_is_found_where_it_stands(spark):
    notices = [(name, text) for name, texts in default_templates().items() for text in texts]
    rows = [(i, f"É some words before. {text} And after it, more.") for i, (_, text) in enumerate(notices)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, text) in enumerate(notices):
        assert (got[i].license, got[i].coverage) == (name, 1.0)
        assert rows[i][1][got[i].start:got[i].end] == text


def test_changed_notices_are_found_and_other_texts_are_not(spark):
    text = NOTICES["ISC"][0].replace("any purpose", "just about any purpose").replace("copyright", "(c)")
    rows = [(1, text), (2, "released under the moon and the stars of the MIT campus"), (3, "License"), (4, "under the")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "ISC")]
    assert 0.8 <= got[0].coverage < 1


def test_versions_and_relatives_are_told_apart(spark):
    texts = {"This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
             "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
             "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under the Apache License, Version 1.1.": None,
             "Licensed under the Zlib License.": None, "Licensed under the House License.": "House"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in scan_licenses(docs).collect()}
    assert [got.get(i) for i in range(len(texts))] == [x if x != "House" else None for x in texts.values()]
    own = scan_licenses(docs, templates={"House": ["Licensed under the House License."]}).where("coverage = 1").collect()
    assert [(r.doc_id, r.license) for r in own] == [(6, "House")]


def test_alignment_allows_words_in_between():
    assert align(list("abcd"), list("xxabzcdx")) == (4, 2, 6)
    assert align(list("abcd"), []) == (0, 0, 0)


def test_odd_rows(spark):
    assert scan_licenses(odd_documents(spark)).count() == 0
