import os
import random
import time
from collections import Counter

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.jobs import byte_level_tokenizer, documents, piece_tokenizer
from feedlens.llm.length_packing import byte_ranks, encoding
from feedlens.llm.token_alignment import _align, align_texts
from tests.llm.plain import odd_documents

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


def brute(texts):
    """Encode whole texts, and compare every byte of theirs."""
    a = Tokenizer.from_str(byte_level_tokenizer())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a_bytes = {i: t for t, i in byte_ranks(byte_level_tokenizer()).items()}

    def b_token(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_at = [k for k, i in enumerate(a_ids) for _ in a_bytes[i]]
        b_at = [k for k, i in enumerate(b_ids) for _ in b_token(i)]
        if not text or not b"".join(map(b_token, b_ids)) == b"".join(a_bytes[i] for i in a_ids) == whole:
            rows.append(([], [], [], ""))
            continue
        links = list(dict.fromkeys(zip(a_at, b_at)))
        cuts = [k for k in range(1, len(whole)) if a_at[k] != a_at[k - 1] and b_at[k] != b_at[k - 1]]
        groups = ";".join("|".join(",".join(str(ids[k]) for k in dict.fromkeys(at[i:j]))
                                   for ids, at in ((a_ids, a_at), (b_ids, b_at)))
                          for i, j in zip([0, *cuts], [*cuts, len(whole)]))
        rows.append((a_ids, b_ids, [(a_ids[i], b_ids[j]) for i, j in links], groups))
    count = Counter(x for r in rows for x in r[2])
    best = {}
    for (_, j), n in count.items():
        best[j] = max(n, best.get(j, 0))
    return [(len(r[0]), len(r[1]), r[3].count(";") + bool(r[3]), len(r[2]), r[3],
             sum(count[x] == best[x[1]] for x in r[2]), sum(count[x] for x in r[2])) for r in rows]


def aligned(docs):
    return align_texts(docs, byte_level_tokenizer(), piece_tokenizer())


def same(docs):
    texts = [r.text for r in docs.select("text").collect()]
    got = aligned(docs).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(brute(texts))


def test_equals_comparing_every_byte(spark, small):
    same(documents(spark, small))


def test_odd_texts(spark):
    # made-up texts with odd spaces, characters of several bytes, special tokens and the model's own space mark
    texts = ["hé \U0001f600丁 \U0001f9ff x<s>", "a  b", " a", "a ", "\n b \n", "a   b", "a▁b", "<|endoftext|> <0x41>",
             "tab\t x", "\x00 nul", "", None, " ", "   x", "don't  stop", "a\x1c b\x85 c"]
    same(odd_documents(spark))
    same(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_groups_can_be_stored_as_an_expression(spark):
    found = align_texts(odd_documents(spark), byte_level_tokenizer(), piece_tokenizer(), groups=F.length("groups"))
    plain = aligned(odd_documents(spark)).withColumn("groups", F.length("groups"))
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_empty_table(spark, small):
    assert aligned(documents(spark, small).limit(0)).count() == 0


def test_aligning_new_words_takes_little_longer_than_their_tokens():
    rng = random.Random(3)  # invented words, nearly all of them different
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(500)) for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    a = encoding(byte_level_tokenizer())
    b = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer())
    align = _align(byte_level_tokenizer(), piece_tokenizer())
    next(align(iter([batch.slice(0, 1)])))  # loads the worker's tokenizers

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    tokens = min(seconds(lambda: [(a.encode_ordinary(t), b.encode_as_ids(t)) for t in texts]) for _ in range(3))
    assert seconds(lambda: list(align(iter([batch])))) < 3 * tokens
