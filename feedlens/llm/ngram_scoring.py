"""Log-probabilities of texts under a smoothed word-pair model of the corpus.

The model is a weighted automaton with failure arcs.  Its states are a root
and one state for each word, "the last word was ...".  A state has an arc for
each word seen after it in training; for any other word the automaton takes
the state's failure arc to the root, which accepts every word.  Reading a text
from left to right, each word adds the weight of its arc, or of the failure
arc and the root's arc, and leads to the word's own state.

Weights interpolate relative frequencies with the root's add-one distribution,
so they sum to one over all words in every state, with one share for all words
never seen.  How much a state leaves to the root falls with how often it was
visited in training.

The automaton of a large corpus fits no single machine, so no task holds it
whole.  Texts are encoded once into blocks of word numbers.  Every block asks
for the arcs that its texts use: it sends hashes of its words and word pairs,
with their counts in training texts, to buckets of hashes; buckets add the
counts of all blocks and return the totals.  A block then holds just the part
of the automaton that its texts walk through.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import by_bytes, mixed, split_words
from feedlens.session import fresh_path

#: Text bytes of one block.  A task that scores holds a block with the counts of all its word pairs.
BLOCK_BYTES = 4 << 20
#: Words, the ends of texts included, whose pairs one bucket counts.
BUCKET_TOKENS = 2_000_000
#: Visits after which a state leaves half of its probability to the root, and how fast that falls.
HALF_AFTER = 2000.0
FALL = 0.3
#: Hash of the end of a text, which is also the state in which a text begins.
END = np.uint64(0x5851F42D4C957F2D)

_BLOCK = "training binary, starts binary, codes binary, words binary, tokens long, trained long"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_bytes(batch, "text", BLOCK_BYTES):
            words = split_words(part.column("text"))
            ends = words.starts[1:]
            codes = np.insert(words.codes, ends, len(words.vocabulary)).astype(np.int32)
            starts = words.starts + np.arange(len(words.starts))
            training = part.column("training").to_numpy(zero_copy_only=False).astype(bool)
            arrays = training, starts.astype(np.int64), codes, np.append(words.hashes(), END)
            trained = int(np.diff(starts)[training].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id")),
                 *(pa.array([x.tobytes()], pa.binary()) for x in arrays),
                 pa.array([len(codes)], pa.int64()), pa.array([trained], pa.int64())],
                names=["ids", "training", "starts", "codes", "words", "tokens", "trained"])


class Block:
    """An encoded block of texts."""

    def __init__(self, row: dict):
        self.training = np.frombuffer(row["training"], bool)
        self.starts = np.frombuffer(row["starts"], np.int64)
        self.codes = np.frombuffer(row["codes"], np.int32)
        self.words = np.frombuffer(row["words"], np.uint64)

    def before(self) -> np.ndarray:
        """The word before each word; a text begins after an end."""
        before = np.empty_like(self.codes)
        before[1:] = self.codes[:-1]
        before[0] = len(self.words) - 1
        return before

    def pairs(self) -> np.ndarray:
        """A hash of each word and the one before it."""
        return mixed(mixed(self.words)[self.before()] + self.words[self.codes])

    def in_training(self) -> np.ndarray:
        return np.repeat(self.training, np.diff(self.starts))


def _requests(bits: int):
    """Each block's distinct hashes and their training counts, cut by their first ``bits`` bits."""
    def rows(block: int, n: int, hashes: np.ndarray, counts: np.ndarray):
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            yield (int(bucket[start]), n, block, hashes[start:stop].tobytes(),
                   counts[start:stop].astype("<u4").tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                block = Block(one)
                used = block.in_training()
                counts = np.bincount(block.codes[used], minlength=len(block.words))
                order = np.argsort(block.words)
                found = list(rows(one["block"], 1, block.words[order], counts[order]))
                hashes = block.pairs()
                every = np.unique(hashes)
                seen, counts = np.unique(hashes[used], return_counts=True)
                totals = np.zeros(len(every), np.int64)
                totals[np.searchsorted(every, seen)] = counts
                found += rows(one["block"], 2, every, totals)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*found, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                    names=["bucket", "n", "block", "hashes", "counts"])
    return run


def _answers(table: pa.Table) -> pa.Table:
    """Totals over all blocks of one bucket, in each block's own order of hashes.

    They are written as the narrowest integers that hold them, of ``width`` bytes.
    """
    hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
    narrow = totals.astype(np.min_scalar_type(totals.max()))
    answers = np.split(narrow[place], np.cumsum([len(x) for x in hashes])[:-1])
    known = [int((totals > 0).sum())] + [0] * (len(answers) - 1)
    return pa.table({"bucket": table["bucket"], "n": table["n"], "block": table["block"],
                     "totals": pa.array([x.tobytes() for x in answers], pa.binary()),
                     "width": pa.array([narrow.itemsize] * len(answers), pa.int32()),
                     "distinct_seen": pa.array(known, pa.int64())})


def state_leaves(visits: np.ndarray) -> np.ndarray:
    """The share of its probability that a state leaves to the root."""
    return 1 / (1 + (visits / HALF_AFTER) ** FALL)


def walk(block: Block, words: np.ndarray, pairs: np.ndarray, trained: int,
         vocabulary: int) -> dict[str, np.ndarray]:
    """Walk the automaton along all texts of a block.

    ``words`` and ``pairs`` are training counts of the block's words and of
    the pair that ends at each of its tokens.
    """
    root = np.log10((words + 1) / (trained + vocabulary + 1))
    left = state_leaves(words)
    failure = np.log10(left)
    state, word = block.before(), block.codes
    weight = failure[state] + root[word]
    arcs = np.flatnonzero(pairs)
    at, to = state[arcs], word[arcs]
    weight[arcs] = np.log10((1 - left[at]) * pairs[arcs] / words[at] + left[at] * 10 ** root[to])
    starts = block.starts[:-1]
    return {"n_tokens": np.diff(block.starts),
            "n_known": np.add.reduceat((words[word] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(root[word], starts),
            "score": np.add.reduceat(weight, starts)}


def _score(trained: int, vocabulary: int):
    def run(encoded: pa.Table, answers: pa.Table) -> pa.Table:
        ids = encoded["ids"].combine_chunks().flatten()
        block = Block(encoded.drop_columns("ids").to_pylist()[0])
        totals = {1: [], 2: []}
        for row in sorted(answers.to_pylist(), key=lambda r: r["bucket"]):
            totals[row["n"]].append(np.frombuffer(row["totals"], f"<u{row['width']}"))
        words = np.empty(len(block.words), np.int64)
        words[np.argsort(block.words)] = np.concatenate(totals[1])
        _, place = np.unique(block.pairs(), return_inverse=True)
        pairs = np.concatenate(totals[2])[place]
        del place, totals, answers
        scores = walk(block, words, pairs, trained, vocabulary)
        return pa.table({"id": ids, "held_out": ~block.training, **scores})
    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Learn from the texts where ``training`` holds and score every text.

    Returns ``(id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``.  Tokens are the text's words (``[^\\x20\\x09-\\x0D]+``, A-Z in
    lower case) and its end; a null text has only the end.  ``n_known`` counts
    those that occur in training texts, ``base_score`` is the root's
    log10-probability of the text and ``score`` the automaton's.  A null
    ``training`` holds the text out.  Repeated rows and null ids are scored
    like any other row; other columns are not read.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "texts-to-score")
    id_type = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                 F.col(text_col).alias("text"))
     .mapInArrow(_encode, f"ids array<{id_type}>, {_BLOCK}")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(path))
    blocks = spark.read.parquet(path)
    tokens, trained = blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    bits = max(0, (tokens // BUCKET_TOKENS)).bit_length()

    path = fresh_path(spark, "arc-counts")
    (blocks.select("block", "training", "starts", "codes", "words")
     .mapInArrow(_requests(bits), "bucket long, n int, block long, hashes binary, counts binary")
     .groupBy("bucket", "n")
     .applyInArrow(_answers, "bucket long, n int, block long, totals binary, width int, distinct_seen long")
     .write.parquet(path))
    answers = spark.read.parquet(path)
    vocabulary = answers.where("n = 1").agg(F.sum("distinct_seen")).first()[0] or 0
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(trained, vocabulary),
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")
