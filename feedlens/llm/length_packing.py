"""Training sequences of power-of-two length, each from a single document.

Every document becomes its token ids and one end-of-document id, and is cut
into pieces whose lengths are powers of two: as many of the longest length as
fit, then the binary digits of what is left, longest first.  Each piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of equal length form a bucket from which batches can be drawn.

Token ids are those of a byte-level ``tokenizers`` file.  In such a file ids
follow the order of merges, so its vocabulary serves as ``tiktoken`` ranks, and
``tiktoken`` gives the same ids several times faster.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import by_bytes

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary by the bytes they stand for.

    Visible characters of Latin-1 stand for their own byte, the other bytes for
    the characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = json.loads(tokenizer_json)
    special = {x["content"] for x in tokenizer["added_tokens"]}
    return {bytes(byte[c] for c in token): rank for token, rank in tokenizer["model"]["vocab"].items()
            if token not in special}


@lru_cache(maxsize=1)
def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The worker's encoding, kept from task to task; special tokens are ordinary text."""
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=byte_ranks(tokenizer_json),
                             special_tokens={})


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n_tokens``, longest first."""
    full, rest = divmod(n_tokens, longest)
    return [longest] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def _pieces(tokenizer_json: str, longest: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer_json).encode_ordinary
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows, starts, lengths, ids, sizes = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    tokens = array("I", [*encode(text or ""), end_id]).tobytes()
                    start, size = 0, len(tokens) // 4
                    for length in piece_lengths(size, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(tokens[4 * start:4 * (start + length)])
                        sizes.append(size)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64())],
                    names=["id", "start", "length", "ids", "doc_tokens"])
    return run


def pack_by_length(docs: DataFrame, tokenizer_json: str, longest: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``(id_col, start, length, ids, doc_tokens, sequence_id, offset)``.

    ``tokenizer_json`` is the content of a byte-level ``tokenizers`` file and
    ``longest`` a power of two.  ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit integers, ``start`` counts the document's
    ids before it and ``doc_tokens`` all of them, the end id included.
    ``sequence_id`` is unique to the piece and ``offset`` is 0, since a
    sequence holds one piece.  A null or empty text is its end id alone.
    Repeated rows and null ids are packed like any other row; other columns
    are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_pieces(tokenizer_json, longest, end_id),
                        f"id {id_type}, start long, length long, ids binary, doc_tokens long")
            .select(F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, for batches of equal lengths."""
    packed.write.partitionBy("length").parquet(path)
