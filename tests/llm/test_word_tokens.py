import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlens.llm.jobs import documents, word_tokenizer
from feedlens.llm.word_tokens import WordVocabulary, decode_ids, encode_texts, split_long, split_short
from tests.llm.plain import odd_documents


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_str(word_tokenizer())


@pytest.fixture(scope="module")
def vocabulary():
    return WordVocabulary(word_tokenizer())


def encoded(vocabulary, text):
    return np.frombuffer(vocabulary.encode(text), "<u4").tolist()


def test_random_texts_encode_as_the_library_does(vocabulary, plain):
    rng = random.Random(5)
    # made-up bits that normalising, splitting or special tokens treat in their own way
    bits = [" ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", " ", "́", "a", "I'll", "don't", "'s", "ΣΑΣ", "İ",
            "É", "e", "ſ", "12", "½", "!?", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "\U0001f600", "_", "ation",
            "日本語", "\x00", "﻿", "</w>"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(9)))
        assert encoded(vocabulary, text) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_character_encodes_as_the_library_does(vocabulary, plain):
    texts = [f"a{chr(c)}b" for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and (c < 0x3400 or c % 97 == 0)]
    for text, want in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert encoded(vocabulary, text) == want.ids, repr(text)


def test_scans_and_heap_merge_alike(vocabulary):
    rng = random.Random(7)
    for _ in range(2000):
        word = "".join(rng.choice("aabeinorst") for _ in range(rng.randrange(1, 90))) + "</w>"
        bounds = [*range(len(word) - 4), len(word)]
        assert split_short(word, bounds[:], vocabulary.ranks) == split_long(word, bounds[:], vocabulary.ranks)


def test_documents_encode_and_decode_as_the_library_does(spark, small, plain):
    for docs in (documents(spark, small), odd_documents(spark)):
        got = decode_ids(encode_texts(docs, word_tokenizer()), word_tokenizer()).collect()
        want = []
        for r in docs.select("doc_id", "text").collect():
            ids = plain.encode(r.text or "", add_special_tokens=False).ids
            want.append((r.doc_id, ids, plain.decode(ids, skip_special_tokens=False)))
        assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark, small):
    assert decode_ids(encode_texts(documents(spark, small).limit(0), word_tokenizer()), word_tokenizer()).count() == 0
