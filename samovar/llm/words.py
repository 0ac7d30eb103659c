"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A word is a longest run of bytes that are not separators.  All functions
take the bytes of many texts at once; a text's words are the slice
``first[i]:first[i + 1]`` of the word arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

# Words up to this many bytes are hashed eight bytes at a time for all words
# together; longer ones are rare and hashed one by one.
LONG_WORD = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


@dataclass
class Words:
    data: np.ndarray  # bytes of all texts, then eight zero bytes
    start: np.ndarray  # where each word starts in data
    end: np.ndarray  # where it ends
    first: np.ndarray  # for each text its first word, then the number of words

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``max_bytes`` of text each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = size[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(size, before + max_bytes, "right")))
            yield batch.slice(row, upto - row)
            row = upto


def split_words(column: pa.Array, separator: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of every text; ``separator`` tells for each byte value whether it parts words."""
    data, offsets = text_bytes(column)
    inside = ~separator[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never runs from one text into the next
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(np.concatenate([data, np.zeros(8, np.uint8)]), start, end, np.searchsorted(start, offsets))


def eight_bytes(words: Words, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each position ``at`` as one integer, zero beyond ``length``."""
    view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    unused = np.uint64(8) * (8 - np.minimum(length, 8)).astype(np.uint64)
    return (view[at] << unused) >> unused


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches the whole result."""
    values = (values ^ (values >> _SHIFT)) * _ODD
    values = (values ^ (values >> _SHIFT)) * _ODD
    return values ^ (values >> _SHIFT)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    length = words.end - words.start
    out = mix(length.astype(np.uint64) + np.uint64(1))
    left = np.flatnonzero(length <= LONG_WORD)
    done = 0
    while len(left):
        out[left] = mix(out[left] ^ eight_bytes(words, words.start[left] + done, length[left] - done))
        done += 8
        left = left[length[left] > done]
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(words.data[words.start[i] : words.end[i]].tobytes())
    return out
