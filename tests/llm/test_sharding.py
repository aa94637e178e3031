from collections import Counter

import numpy as np

from feedlens.llm.jobs import documents
from feedlens.llm.sharding import assign_shards, place
from tests.llm.plain import odd_documents


def test_every_row_has_a_slot_of_its_own(spark, small):
    for docs in (documents(spark, small), odd_documents(spark)):
        rows = assign_shards(docs, 4, columns=("doc_id", "text")).collect()
        assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
        assert all(r.size == len((r.text or "").encode()) + 1 for r in rows)
        for shard in {r.shard for r in rows}:
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))
    assert assign_shards(documents(spark, small).limit(0), 4).count() == 0


def test_bytes_and_rows_are_balanced_with_a_hot_text(spark):
    rows = [(i, "the same text") for i in range(3000)] + [(i, f"{i} " * (i % 40)) for i in range(3000, 9000)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    for value in (lambda r: r.size, lambda r: 1):
        sizes = Counter()
        for r in got:
            sizes[r.shard] += value(r)
        assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    rows = [(i, f"text {i % 200} " * (1 + i % 7)) for i in range(1400)] + [(i, "a frequent text") for i in range(1400, 1560)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    shards = {}
    for r in got:
        shards.setdefault(r.text, set()).add(r.shard)
    assert all(len(x) == 1 for x in shards.values())
    n_rows = Counter(r.shard for r in got)
    assert len(n_rows) == 8 and max(n_rows.values()) <= 1.1 * min(n_rows.values())
    for shard in n_rows:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n_rows[shard]))


def test_placing_balances_all_sizes_jointly():
    rng = np.random.default_rng(4)
    sizes = rng.gamma(1.0, 1.0, (500, 3))
    shard = place(sizes, 5)
    totals = np.array([sizes[shard == s].sum(axis=0) for s in range(5)])
    assert (totals.max(axis=0) < 1.03 * totals.min(axis=0)).all()
