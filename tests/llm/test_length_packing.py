import random

import numpy as np
from tokenizers import Tokenizer

from feedlens.llm.jobs import byte_level_tokenizer, documents
from feedlens.llm.length_packing import encoding, pack_by_length
from tests.llm.plain import odd_documents


def test_ids_are_those_of_the_tokenizer_file():
    plain = Tokenizer.from_str(byte_level_tokenizer())
    plain.encode_special_tokens = True
    encode = encoding(byte_level_tokenizer()).encode_ordinary
    rng = random.Random(2)
    bits = [" ", " ", " ", "\n", "\t", " ", "\x85", "\x1c", " ", "a", "don't", "É", "12", "!?", "<|endoftext|>", "😀", "_"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(9)))
        want = plain.encode(text, add_special_tokens=False).ids
        assert encode(text) == want, repr(text)


def test_pieces_give_back_every_document(spark, small):
    plain = Tokenizer.from_str(byte_level_tokenizer())
    for docs in (documents(spark, small), odd_documents(spark).dropDuplicates(["doc_id"])):
        pieces = pack_by_length(docs, byte_level_tokenizer(), longest=256).collect()
        assert len({p.sequence_id for p in pieces}) == len(pieces)
        assert all(p.length & (p.length - 1) == 0 and p.length <= 256 and p.offset == 0 for p in pieces)
        joined = {}
        for p in sorted(pieces, key=lambda p: p.start):
            ids = joined.setdefault(p.doc_id, [])
            assert p.start == len(ids) and len(p.ids) == 4 * p.length
            ids += np.frombuffer(p.ids, "<u4").tolist()
        for r in docs.select("doc_id", "text").collect():
            assert joined[r.doc_id] == plain.encode(r.text or "", add_special_tokens=False).ids + [0]


def test_empty_table(spark, small):
    assert pack_by_length(documents(spark, small).limit(0), byte_level_tokenizer()).count() == 0
