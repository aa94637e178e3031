import pytest

from feedlens.llm.jobs import documents
from feedlens.llm.source_mixing import mix_sources
from tests.llm.plain import odd_documents, words


def targets(sizes, weights=(5, 2, 1)):
    """Share the total by weight; what exceeds three times a source's size is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        want = {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in names}
        over = {s for s in names if s not in full and want[s] > 3 * sizes[s]}
        if not over:
            return want
        full |= over


def test_sources_meet_their_targets(spark, small):
    for docs in (documents(spark, small), odd_documents(spark)):
        rows = [(r.source, len(words(r.text))) for r in docs.select("source", "text").collect()]
        sizes = {s: sum(n for x, n in rows if x == s) for s, _ in rows}
        want = targets(sizes)
        got = mix_sources(docs, block_words=16).documents.collect()
        assert len(got) == len(rows)
        for source, size in sizes.items():
            own = [r for r in got if r.source == source]
            assert {r.source_size for r in own} == {size}
            assert own[0].target == pytest.approx(want[source])
            assert abs(sum(r.taken for r in own) - want[source]) <= 1
        assert all(0 <= r.taken <= 3 * r.size for r in got)


def test_every_stretch_holds_the_sources_by_weight_and_reruns_agree(spark):
    rows = [(i, "w " * 50, f"s{i % 4}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = sorted(map(tuple, mix_sources(docs, block_words=100).slices.collect()))
    assert mixed == sorted(map(tuple, mix_sources(docs.repartition(5), block_words=100).slices.collect()))
    share = {"s0": 5 / 13, "s1": 2 / 13, "s2": 1 / 13, "s3": 5 / 13}
    for first in (0, 300, 700):
        part = [r for r in mixed if first <= r[0] < first + 200]
        total = sum(r[4] for r in part)
        for source, wanted in share.items():
            assert abs(sum(r[4] for r in part if r[1] == source) / total - wanted) < 0.03


def test_empty_table(spark, small):
    assert mix_sources(documents(spark, small).limit(0)).documents.count() == 0
