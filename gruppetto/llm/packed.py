"""Whole batches of texts as numpy arrays of bytes, words and shingles.

A word is a run of characters other than space and the control characters
tab to carriage return.  Words are found and hashed for all texts of a batch
at once, so that no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16
#: Bytes whose running sums are held at once, as these take many times as much.
SUMMED_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def slices(batch: pa.RecordBatch, *columns: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` in runs whose texts in ``columns`` take at most ``most``
    bytes together; a row above that stands alone."""
    sizes = np.zeros(batch.num_rows, np.int64)
    for name in columns:
        sizes += pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        stop = min(stop, start + SLICE_ROWS)
        yield batch.slice(start, stop - start)
        start = stop
    # Spark keeps Python workers for later stages; what they hold would add up.
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # where the C library has it
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and where each text begins, with
    the end of the last one (null: empty)."""
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the index of its
    first word, with the number of all words at the end."""
    inside = ~SPACE[data]
    held = offsets[:-1] < offsets[1:]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:] = ~inside[:-1]
    closes[:-1] = ~inside[1:]
    opens[offsets[:-1][held]] = True
    closes[offsets[1:][held] - 1] = True
    begins = np.flatnonzero(inside & opens)
    return begins, np.flatnonzero(inside & closes) + 1, np.searchsorted(begins, offsets)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which ``span_hashes`` gets the hash of any run of bytes."""
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers, out=sums[1:])
    inverse = np.ones(len(data) + 1, np.uint64)
    np.cumprod(np.full(len(data), pow(_BASE, -1, _MASK + 1), np.uint64), out=inverse[1:])
    return sums, inverse


def span_hashes(sums: np.ndarray, inverse: np.ndarray, begins, ends) -> np.ndarray:
    """64-bit hash of the bytes from ``begins`` up to ``ends``; equal bytes have
    equal hashes wherever they stand."""
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a column of texts, and where each text's words begin."""
    data, offsets = text_bytes(column)
    begins, ends, cuts = word_spans(data, offsets)
    hashes, first = np.empty(len(begins), np.uint64), 0
    while first < len(begins):
        start = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, start + SUMMED_BYTES, side="right")))
        hashes[first:last] = span_hashes(
            *prefix_sums(data[start:ends[last - 1]]), begins[first:last] - start, ends[first:last] - start)
        first = last
    return hashes, cuts


def shingle_hashes(words: np.ndarray, cuts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the index of its text.

    A text of fewer words is one shingle; a text without words has none.
    """
    counts = np.diff(cuts)
    texts = np.repeat(np.arange(len(counts)), counts)
    hashes, owners = [], []
    for length in range(1, size + 1):
        if length == size:
            at = np.arange(len(words)) if size == 1 else np.flatnonzero(
                np.arange(len(words)) + size <= cuts[1:][texts])
        else:
            at = cuts[:-1][counts == length]
        joined = np.full(len(at), length, np.uint64)
        for k in range(length):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[at + k]
        hashes.append(mix(joined))
        owners.append(texts[at])
    return np.concatenate(hashes), np.concatenate(owners)


def counted(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs as one number each, text in the high bits,
    and how often each occurs; up to 65,536 texts at once."""
    keys = np.sort((texts.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(first)
    return keys[at], np.diff(np.append(at, len(keys)))
