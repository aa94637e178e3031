import random

from feedlens.llm.jobs import documents
from feedlens.llm.quality_outliers import judge_quality
from tests.llm.plain import odd_documents, words


def counts(text):
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    seen, at = {}, set()
    for i in range(len(w) - 7):
        seen.setdefault(tuple(w[i:i + 8]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            at.update(i + k for i in starts for k in range(8))
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(at), len(w) < 20 or 100 * len(at) > 30 * len(w))


def test_counts_equal_plain_python(spark, small):
    for docs in (documents(spark, small), odd_documents(spark)):
        want = sorted(((r.doc_id, *counts(r.text)) for r in docs.select("doc_id", "text").collect()), key=str)
        got = judge_quality(docs).drop("text_hash").collect()
        assert sorted((tuple(r)[:7] for r in got), key=str) == want
        assert not any(r.base_failed and r.kept for r in got)


def test_outliers_of_a_group_are_rejected_and_others_kept(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(30, 400))) + ".", "en", f"s{i % 3}") for i in range(600)]
    rows += [(1000 + i, " ".join(word().upper() + "!!$$$" for _ in range(200)), "en", "s0") for i in range(40)]
    rows += [(2000, " ".join(word() + "|||" for _ in range(200)), "fr", "alone")]
    got = {r.doc_id: r.kept for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i] for i in range(600))
    assert not any(got[i] for i in range(1000, 1040))
    assert not got[2000]  # the only text of its language is compared with all texts


def test_every_text_within_the_fixed_limits_gets_a_distance(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    text = lambda end="": " ".join(word() + end for _ in range(150))
    rows = [(i, text(), "en", "large") for i in range(300)]
    rows += [(1000 + i, text("$$$!!"), "en", "small") for i in range(50)]
    rows += [(2000 + i, text(), "es", f"s{i % 3}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = judge_quality(docs).collect()
    assert all(r.distance is not None for r in got)
    assert {r.doc_id for r in got if not r.kept} == set(range(1000, 1050))
    alone = judge_quality(docs.where("lang = 'es'")).collect()
    assert len(alone) == 30 and all(r.distance is not None and r.kept for r in alone)


def test_empty_table(spark, small):
    assert judge_quality(documents(spark, small).limit(0)).count() == 0
