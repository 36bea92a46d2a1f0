"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow string buffers.

A word is a run of bytes other than space and U+0009 to U+000D, with A-Z lower-cased.
Its hash is a polynomial over its bytes, taken from running sums, then mixed; nothing is
created per word, so a batch of any text mix costs the same per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_TEXT = 2 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (a bijection)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    steps = np.full(SLICE_BYTES + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWERS, INVERSE_POWERS = _powers(BASE), _powers(INVERSE)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_lower = np.arange(256)
_lower[65:91] += 32
BYTE_VALUE = mix((_lower + 1).astype(np.uint64) * np.uint64(BASE))
CASED_BYTE_VALUE = mix((np.arange(256) + 1).astype(np.uint64) * np.uint64(BASE))


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """begins[0], begins[0] + 1, ... for sizes[0] numbers, then the same for the next range."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Numbered:
    """Numbers distinct hashes from 0 on, in the order in which they are first met."""

    def __init__(self) -> None:
        self.keys, self.numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each hash, and where those with new numbers are, in their order."""
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != distinct[at < len(self.keys)]
        own = len(self.keys) + np.arange(new.sum())
        self.keys, self.numbers = np.insert(self.keys, at[new], distinct[new]), np.insert(self.numbers, at[new], own)
        return self.numbers[np.searchsorted(self.keys, distinct)][which], example[new]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts (null: empty)."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in pieces of at most SLICE_TEXT bytes of text or one row."""
    for batch in batches:
        offsets = text_buffers(batch.column(batch.schema.get_field_index(column)))[1]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_TEXT, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
        pa.default_memory_pool().release_unused()


def _hash_near(data: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the spans data[first:last], all within SLICE_BYTES of data."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * POWERS[: len(data)], out=sums[1:])
    return (sums[last] - sums[first]) * INVERSE_POWERS[first]


def _hash_long(data: np.ndarray, values: np.ndarray) -> np.uint64:
    """The same polynomial for a span longer than one slice."""
    total, scale = 0, 1
    for at in range(0, len(data), SLICE_BYTES):
        part = data[at : at + SLICE_BYTES]
        total += scale * int((values[part] * POWERS[: len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(BASE, SLICE_BYTES, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """Hashes of the spans data[first:last], which follow each other; `values` has a number per byte."""
    hashes = np.empty(len(first), dtype=np.uint64)
    at = 0
    while at < len(first):
        start = first[at]
        stop = int(np.searchsorted(last, start + SLICE_BYTES, side="right"))
        if stop <= at:
            hashes[at] = _hash_long(data[start : last[at]], values)
            at += 1
            continue
        hashes[at:stop] = _hash_near(data[start : last[stop - 1]], first[at:stop] - start, last[at:stop] - start, values)
        at = stop
    return mix(hashes)


def spans_at(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [bytes(view[a:b]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte + 1 of every run of other bytes than `separators`; none crosses a text's end."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (n + 1)."""
    data, offsets = text_buffers(texts)
    first, last = word_spans(data, offsets)
    return span_hashes(data, first, last), np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of n words.

    A text of fewer words has its whole word sequence as its one shingle, and a text
    without words has none.
    """
    total = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * POWERS[k + 1]
    total = mix(total)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= n:
            run = np.sort(total[a : b - n + 1])
            yield run[np.concatenate(([True], run[1:] != run[:-1]))]
        elif b > a:
            yield mix((words[a:b] * POWERS[1 : b - a + 1]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
