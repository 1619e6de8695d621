"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of characters other than the ASCII white space (space, tab to
carriage return), with ``A-Z`` lower-cased. All work is NumPy over the UTF-8
bytes of many texts at once; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes handled at once inside a task; longer texts come one by one.
PIECE_BYTES = 4 << 20
_HASH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct stays distinct)."""
    x = np.asarray(values, np.uint64).copy()
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def byte_codes(fold_case: bool) -> np.ndarray:
    """One random 64-bit code per byte value; ``A-Z`` share those of ``a-z``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CODES = byte_codes(fold_case=True)
_UP = powers(_BASE, _HASH_BYTES + 1)
_DOWN = powers(pow(_BASE, -1, 1 << 64), _HASH_BYTES + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` text bytes or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of several texts: hash, byte span, and first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, _SPACE)
    return Words(span_hashes(data, starts, ends, _CODES), starts, ends,
                 np.searchsorted(starts, offsets))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``gaps`` (256 flags) does not mark."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # words never run from one text into the next
    after_gap = np.ones(len(data), bool)
    after_gap[1:] = ~inside[:-1]
    starts = np.flatnonzero(inside & (after_gap | edge[:-1]))
    before_gap = np.ones(len(data), bool)
    before_gap[:-1] = ~inside[1:]
    return starts, np.flatnonzero(inside & (before_gap | edge[1:])) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray) -> np.ndarray:
    """Hash of each byte span (spans in order, not overlapping)."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(int(np.searchsorted(ends, base + _HASH_BYTES, "right")), at + 1)
        begin, end = starts[at:upto] - base, ends[at:upto] - base
        size = int(end[-1])
        up, down = (_UP, _DOWN) if size <= _HASH_BYTES else (
            powers(_BASE, size + 1), powers(pow(_BASE, -1, 1 << 64), size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base:base + size]] * up[:size], out=sums[1:])
        out[at:upto] = (sums[end] - sums[begin]) * down[begin]
        at = upto
    return mix(out)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words has none.
    """
    n = words.counts()
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], count)
    stop = np.repeat(words.first[1:], count)
    size, base = len(words.hashes), np.uint64(_BASE)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    rolled = np.zeros(size, np.uint64)
    for k in range(width):
        rolled = rolled * base + padded[k:k + size]
    out = rolled[at]
    short = np.flatnonzero(at + width > stop)
    out[short] = 0
    for k in range(width):
        out[short] = out[short] * base + np.where(
            at[short] + k < stop[short], padded[at[short] + k], np.uint64(0))
    return mix(out), first
