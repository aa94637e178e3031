"""Which tokens of two tokenizers stand for the same bytes of a text.

Tokenizer A is a byte-level ``tokenizers`` file, tokenizer B a ``sentencepiece``
model that puts a space before each text; A reads the text with that space too.
A token ends where the bytes that the tokens decode to end, which may be inside a
character.

Texts are aligned many at a time.  Written one after the other, their tokens end at
byte offsets that both sides share at the end of each text, so links and groups
follow from two sorted lists of ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.length_packing import byte_ranks, encoding
from feedlens.llm.words import by_bytes
from feedlens.session import fresh_path

#: Bytes of text that are aligned, and whose distinct pairs are counted, at once.
SLICE_BYTES = 4 << 20
NO_TOKENS = np.empty(0, np.int64), np.empty(0, np.int64)


def _offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.cumsum([0, *lengths])


@lru_cache(maxsize=1)
def text_aligner(a_json: str, b_model: bytes) -> Callable[[list[str | None]], dict[str, pa.Array]]:
    """The worker's function from whole texts to the columns of their alignments.

    ``links`` holds 64-bit numbers, the A id in the upper half and the B id in the lower.
    """
    encode_a = encoding(a_json).encode_ordinary
    b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
    a_bytes = {i: token for token, i in byte_ranks(a_json).items()}
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in enumerate(pieces)]
    all_a, all_b = max(a_bytes) + 1, len(b_bytes)
    a_sizes = np.array([len(a_bytes.get(i, b"")) for i in range(all_a)])
    b_sizes = np.array([len(token) for token in b_bytes])
    # each id with what may follow it in the groups
    written = pa.array([f"{i}{mark}" for n, marks in ((all_a, (",", "|")), (all_b, (",", ";", "")))
                        for mark in marks for i in range(n)])

    def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return NO_TOKENS
        spaced = " " + text
        a_ids, b_ids = encode_a(spaced), b.encode_as_ids(text)
        if not b"".join([a_bytes[i] for i in a_ids]) == b"".join([b_bytes[i] for i in b_ids]) == spaced.encode():
            return NO_TOKENS
        return np.array(a_ids, np.int64), np.array(b_ids, np.int64)

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        of_a, of_b = zip(*map(tokens, texts))
        a_starts, b_starts = _offsets(map(len, of_a)), _offsets(map(len, of_b))
        a_ids, b_ids = np.concatenate(of_a), np.concatenate(of_b)
        a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
        text_ends = np.append(0, b_ends)[b_starts]
        in_a, in_b = np.zeros((2, text_ends[-1] + 1), bool)
        in_a[a_ends], in_b[b_ends] = True, True

        # bytes between two ends belong to one token of each side
        ends = np.flatnonzero(in_a | in_b)
        links = a_ids[np.cumsum(in_a[ends]) - in_a[ends]] << 32 | b_ids[np.cumsum(in_b[ends]) - in_b[ends]]
        link_starts = np.searchsorted(ends, text_ends, side="right")

        # a group's A tokens are written before its B tokens
        a_last, b_last = in_b[a_ends], in_a[b_ends]
        a_until, b_until = (np.append(0, np.flatnonzero(last) + 1) for last in (a_last, b_last))
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + b_until[np.cumsum(a_last) - a_last]] = a_ids + all_a * a_last
        mark = b_last.astype(np.int64)
        mark[b_starts[1:][np.diff(b_starts) > 0] - 1] = 2
        order[np.arange(len(b_ids)) + a_until[np.cumsum(b_last) - b_last + 1]] = b_ids + all_b * mark + 2 * all_a
        groups = pa.ListArray.from_arrays(pa.array(a_starts + b_starts, pa.int32()), written.take(pa.array(order)))
        return {"n_a": pa.array(np.diff(a_starts)), "n_b": pa.array(np.diff(b_starts)),
                "n_groups": pa.array(np.diff(np.append(0, np.cumsum(b_last))[b_starts])),
                "n_links": pa.array(np.diff(link_starts)), "groups": pc.binary_join(groups, ""),
                "links": pa.array([links[i:j].tobytes() for i, j in zip(link_starts, link_starts[1:])], pa.binary())}

    return run


def _align(a_json: str, b_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = text_aligner(a_json, b_model)
        for batch in batches:
            for part in by_bytes(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), **align(part.column("text").to_pylist())})
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by codes into their block's distinct pairs, which its first row holds."""
    first = TaskContext.get().partitionId() << 32
    for block, batch in enumerate(batches, first):
        links = batch.column("links").to_pylist()
        ends = np.cumsum([0, *map(len, links)]) // 8
        pairs, codes, counts = np.unique(np.frombuffer(b"".join(links), "<i8"), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent pairs get small codes, which compress well
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        codes, rest = rank[codes], [None] * (batch.num_rows - 1)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([block] * batch.num_rows, pa.int64()),
             pa.array([codes[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary()),
             pa.array([pairs[order].tobytes(), *rest], pa.binary()),
             pa.array([counts[order].astype("<i8").tobytes(), *rest], pa.binary())],
            names=[*batch.schema.names[:-1], "block", "codes", "pairs", "counts"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
            pairs = np.frombuffer(pairs, "<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), block)), pa.array(np.arange(len(pairs), dtype=np.int32)),
                 pa.array(pairs), pa.array(np.frombuffer(counts, "<i8"))], names=["block", "code", "pair", "n"])


def _sums(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    code = pairs.column("code").to_numpy()
    count, best = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
    count[code], best[code] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    codes = [np.frombuffer(x, np.uint32) for x in rows.column("codes").to_pylist()]
    return (rows.drop_columns(["block", "codes"])
            .append_column("n_best", pa.array([int(best[x].sum()) for x in codes], pa.int64()))
            .append_column("count_sum", pa.array([int(count[x].sum()) for x in codes], pa.int64())))


def align_texts(docs: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                groups: Column | None = None) -> DataFrame:
    """One row per document: ``(id_col, n_a, n_b, n_groups, n_links, groups, n_best, count_sum)``.

    ``a_json`` is the content of a byte-level ``tokenizers`` file, ``b_model``
    that of a ``sentencepiece`` model.  ``groups`` writes the smallest runs of
    tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``; an expression
    over that column, given as ``groups``, is stored in its place.

    A link is an A and a B token that share a byte, and its count is how many
    links of the whole table join the same two ids.  ``count_sum`` adds the counts
    of a document's links, ``n_best`` tells how many have the highest count of
    their B id, ties included.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not
    give back byte for byte: their counts are 0.  Special tokens in a text are
    ordinary text.  Repeated rows and null ids are kept; other columns are not read.

    Documents are stored in blocks that keep each distinct pair once, so what is
    counted, joined and handed back is a block's distinct pairs and not its links.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    align = _align(a_json, b_model)
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    kept = (F.col("groups") if groups is None else groups).alias("groups")
    path = fresh_path(spark, "aligned-texts")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(lambda batches: _pack(align(batches)),
                 f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                 "block long, codes binary, pairs binary, counts binary")
     .select("id", *counts, kept, "block", "codes", "pairs", "counts")
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)

    pairs = (stored.where("pairs is not null").select("block", "pairs", "counts")
             .mapInArrow(_unpack, "block long, code int, pair long, n long"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b_id", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b_id").agg(F.max("count").alias("highest"))
    counted = (totals.join(highest, "b_id")
               .select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    rows = stored.select("id", *counts, "groups", "block", "codes")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-2])
    return (rows.groupBy("block")
            .cogroup(pairs.join(counted, "pair").select("block", "code", "count", "best").groupBy("block"))
            .applyInArrow(_sums, f"{schema}, n_best long, count_sum long").withColumnRenamed("id", id_col))
