"""Token ids of texts under a word-based byte-pair vocabulary, and texts from ids.

The vocabulary is a ``tokenizers`` file whose tokens never reach across white
space and mark the end of a word.  The file's own normaliser and word pattern
prepare each distinct run of visible characters; merging happens here.

A short word holds its part boundaries and the rank of each adjacent pair in two
small arrays.  The smallest rank is found by a scan, its inner boundary removed,
and the ranks beside it looked up again, until no pair can merge.  A long word
takes the next pair from a heap instead, which gives the same parts.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.words import Remembered, by_bytes

#: Longer words take their merges from a heap, since scans would cost the square of the length.
SHORT = 64

NO_MERGE = 1 << 40

Ranks = dict[tuple[str, str], int]


def split_short(word: str, bounds: list[int], ranks: Ranks) -> list[int]:
    """Boundaries of ``word`` after all merges, by scans for the smallest rank."""
    get = ranks.get
    parts = [word[i:j] for i, j in zip(bounds, bounds[1:])]
    adjacent = [get(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
    while adjacent and (least := min(adjacent)) < NO_MERGE:
        i = adjacent.index(least)
        del bounds[i + 1], adjacent[i]
        start, end = bounds[i], bounds[i + 1]
        merged = word[start:end]
        if i < len(adjacent):
            adjacent[i] = get((merged, word[end:bounds[i + 2]]), NO_MERGE)
        if i:
            adjacent[i - 1] = get((word[bounds[i - 1]:start], merged), NO_MERGE)
    return bounds


def split_long(word: str, bounds: list[int], ranks: Ranks) -> list[int]:
    """Boundaries of ``word`` after all merges, by a heap of ranked pairs."""
    after = dict(zip(bounds, bounds[1:]))
    before = dict(zip(bounds[1:], bounds))
    heap: list[tuple[int, int, int, int]] = []

    def offer(left: int | None) -> None:
        middle = after.get(left)
        right = after.get(middle)
        if right is not None and (rank := ranks.get((word[left:middle], word[middle:right]))) is not None:
            heapq.heappush(heap, (rank, left, middle, right))

    for start in bounds:
        offer(start)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if after.get(left) == middle and after.get(middle) == right:
            del after[middle], before[middle]
            after[left], before[right] = right, left
            offer(before.get(left))
            offer(left)
    return [bounds[0], *after.values()]


class WordVocabulary:
    """Encodes and decodes runs of visible characters with a ``tokenizers`` file."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalise = tokenizer.normalizer.normalize_str
        self.words = tokenizer.pre_tokenizer.pre_tokenize_str
        self.end = settings["model"]["end_of_word_suffix"]
        self.ids = settings["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(settings["model"]["merges"])}
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.plain_words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: token for token, i in (self.ids | self.special).items()}
        self.run_ids = Remembered(self.encode_run)
        self.word_ids = Remembered(self.encode_word)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's byte characters."""
        bounds = [*range(len(word)), len(word) + len(self.end)]
        split = split_short if len(word) <= SHORT else split_long
        word += self.end
        bounds = split(word, bounds, self.ranks)
        return [self.ids[word[i:j]] for i, j in zip(bounds, bounds[1:])]

    def split_words(self, text: str) -> list[str]:
        """The words of a text without special tokens, in the vocabulary's byte characters."""
        if text.isascii() and text.isprintable():
            return self.plain_words(text.lower())
        return [word for word, _ in self.words(self.normalise(text))]

    def encode_run(self, run: bytes) -> bytes:
        """Ids of a run without ASCII white space, as little-endian unsigned 32-bit integers."""
        ids = array("I")
        for part in self.special_pattern.split(run.decode()):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word in self.split_words(part):
                    ids.extend(self.word_ids[word])
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        self.run_ids.trim()
        self.word_ids.trim()
        return b"".join(map(self.run_ids.__getitem__, text.encode().split()))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def vocabulary(tokenizer_json: str) -> WordVocabulary:
    """The worker's vocabulary, kept from task to task."""
    return WordVocabulary(tokenizer_json)


def _each(column: str, values: Callable[[pa.Array], list], value_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, column):
                found = pa.array(values(part.column(column)), value_type)
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, "found"])
    return run


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(id_col, ids)``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file for lower-case
    words.  ``ids`` are little-endian unsigned 32-bit integers.  Special tokens
    of the file are recognised in texts and none is added.  A null text has no
    ids, like an empty one.  Repeated rows and null ids are kept; other columns
    are not read.
    """
    def values(texts: pa.Array) -> list[bytes]:
        encode = vocabulary(tokenizer_json).encode
        return [encode(text or "") for text in texts.to_pylist()]

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_each("text", values, pa.binary()), f"id {id_type}, text string, found binary")
            .select(F.col("id").alias(id_col), F.col("found").alias("ids")))


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded`` to the rows of :func:`encode_texts`: the tokens of ``ids``, special ones
    included, with spaces between them.  Null ids give an empty text."""
    def values(ids: pa.Array) -> list[str]:
        decode = vocabulary(tokenizer_json).decode
        return [decode(x or b"") for x in ids.to_pylist()]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return (encoded.mapInArrow(_each("ids", values, pa.string()), f"{fields}, found string")
            .withColumnRenamed("found", "decoded"))
