"""Words of whole texts as NumPy arrays, for operators that run on Arrow batches.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``)
after lower-casing A-Z; every other character stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once, so that memory does not follow the batch size.
SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Word ``codes[starts[i]:starts[i + 1]]`` of text ``i``, into ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary, alike in every process."""
        if not len(self.vocabulary):
            return np.empty(0, np.uint64)
        return pd.util.hash_array(self.vocabulary, categorize=False)


def split_words(texts: pa.Array) -> Words:
    """Words of each text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    kept = codes != pc.index(words.dictionary, "").as_py()
    starts = np.concatenate(([0], np.cumsum(kept)))[lists.offsets.to_numpy()]
    return Words(codes[kept], starts, vocabulary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def by_bytes(batch: pa.RecordBatch, column: str,
             limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts together hold about ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Remembered(dict):
    """Results of ``function`` by argument, for short texts that come again and again.

    A plain dictionary answers several times faster than a cache that tracks each use.  Once it
    holds ``most`` results, :meth:`trim` starts a new one and takes over from the old one what is
    asked for again.  Long arguments are never kept.
    """

    def __init__(self, function, most: int = 1 << 17, longest: int = 64):
        super().__init__()
        self.function, self.most, self.longest, self.old = function, most, longest, {}

    def __missing__(self, argument):
        result = self.old.get(argument)
        if result is None:
            result = self.function(argument)
        if len(argument) <= self.longest:
            self[argument] = result
        return result

    def trim(self) -> None:
        if len(self) > self.most:
            self.old = dict(self)
            self.clear()
