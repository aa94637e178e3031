import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from feedlens.llm import ngram_scoring
from feedlens.llm.jobs import documents, scored_documents
from tests.llm.plain import odd_documents, words

END = object()


def tokens(text):
    return [*("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words(text)), END]


def plain_scores(rows):
    """Score rows ``(id, text, training)`` with dictionaries."""
    single, pair = Counter(), Counter()
    for _, text, training in rows:
        t = tokens(text)
        if training:
            single.update(t)
            pair.update(zip([END, *t], t))
    n, v = sum(single.values()), len(single)
    out = {}
    for key, text, training in rows:
        t = tokens(text)
        base = [(single[w] + 1) / (n + v + 1) for w in t]
        score = 0.0
        for before, word, root in zip([END, *t], t, base):
            left = 1 / (1 + (single[before] / ngram_scoring.HALF_AFTER) ** ngram_scoring.FALL)
            score += math.log10(left * root + ((1 - left) * pair[before, word] / single[before] if single[before] else 0))
        out[key] = (not training, len(t), sum(single[w] > 0 for w in t), n,
                    pytest.approx(sum(map(math.log10, base))), pytest.approx(score))
    return out


def test_equals_plain_python_over_many_buckets(spark, small, monkeypatch):
    monkeypatch.setattr(ngram_scoring, "BUCKET_TOKENS", 5000)
    rows = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 != 2) for r in documents(spark, small).collect()]
    got = {r[0]: tuple(r)[1:] for r in scored_documents(spark, small).collect()}
    assert got == plain_scores(rows)


def test_odd_rows(spark):
    docs = odd_documents(spark).dropDuplicates(["doc_id"])
    rows = [(r.doc_id, r.text, r.doc_id is not None) for r in docs.collect()]
    got = {r[0]: tuple(r)[1:] for r in ngram_scoring.score_texts(docs, F.col("doc_id") > 0).collect()}
    assert got == plain_scores(rows)
    assert ngram_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert ngram_scoring.score_texts(docs, F.lit(False)).count() == len(rows)


def test_a_block_is_scored_in_bounded_memory():
    # invented words; one batch of 12 MB of text
    text = " ".join(f"w{i * i % 99_991}" for i in range(160_000))
    n = 12_000_000 // len(text)
    batch = pa.RecordBatch.from_pydict({"id": range(n), "training": [True] * n, "text": [text] * n})
    blocks = [b.append_column("block", pa.array([i])) for i, b in enumerate(ngram_scoring._encode(iter([batch])))]
    asked = pa.Table.from_batches(ngram_scoring._requests(0)(iter(blocks)))
    answers = pa.concat_tables([ngram_scoring._answers(asked.filter(pc.field("n") == k)) for k in (1, 2)])
    first = pa.Table.from_batches(blocks[:1])
    tracemalloc.start()
    ngram_scoring._score(1, 1)(first, answers.filter(pc.field("block") == 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_each_state_sums_to_one():
    visits = np.array([0, 1, 50, 10_000])
    assert ((ngram_scoring.state_leaves(visits) <= 1) & (ngram_scoring.state_leaves(visits) > 0)).all()
    assert ngram_scoring.state_leaves(visits)[0] == 1
