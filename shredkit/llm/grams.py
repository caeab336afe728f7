"""Hashed byte and word n-grams of whole Arrow text columns, computed in numpy without a Python loop over characters.

Texts are taken in blocks of whole texts that fit the processor's cache.  A text longer than a block is cut at white
space, at places that depend on nothing but the text.  So words stay whole, and only the few n-grams of bytes that span
such a cut are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(BLOCK, 0x100000001B3, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, pow(0x100000001B3, -1, 1 << 64), np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the column, and where each text begins in them (one more entry for the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of a block, the bounds of the texts in it, and the row numbers of those texts."""
    data, bounds = text_bytes(texts)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        after = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK, "right")) - 1)
        start, end = int(bounds[row]), int(bounds[after])
        if end - start <= BLOCK:
            yield data[start:end], bounds[row:after + 1] - start, np.arange(row, after)
        else:
            while start < end:
                piece = data[start:min(end, start + BLOCK)]
                if start + BLOCK < end:
                    spaces = np.flatnonzero(piece <= 32)  # a single word longer than a block has to be cut
                    piece = piece[:spaces[-1] + 1] if len(spaces) else piece
                yield piece, np.array([0, len(piece)]), np.array([row])
                start += len(piece)
        row = after


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of whole rows with about `size` bytes of text each, to bound what one step holds."""
    row, (_, bounds) = 0, text_bytes(batch.column(column))
    while row < len(batch):
        after = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield batch.slice(row, after - row)
        row = after


def byte_grams(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The slot, below 2**bits, of the n-gram that begins at each byte."""
    size = max(0, len(data) - n + 1)
    mixed = np.zeros(size, np.uint32)
    for i in range(n):
        mixed += data[i:i + size]
        mixed *= np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0xC2B2AE35)
    mixed >>= np.uint32(32 - bits)
    return mixed


def gram_ranges(bounds: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last+1 n-gram that lies within each text; `size`: number of n-grams of the block."""
    first = np.minimum(bounds[:-1], size)
    return first, np.clip(bounds[1:] - n + 1, first, size)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (run of bytes above 32), and the number of words before each bound."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data > 32
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _POWERS[:len(data)], out=total[1:])
    return (total[end] - total[start]) * _INVERSES[start], np.searchsorted(start, bounds)


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Slots below 2**bits for 64-bit hashes; equal hashes share one, and zero stays zero."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _STEP
    return (mixed >> np.uint64(64 - bits)).astype(np.uint32)


def range_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sum of values[first:last] for each pair; empty ranges give 0."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[last] - total[first]


#: Punctuation and control characters separate plain words; bytes of letters outside ASCII are part of them.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in _PLAIN], np.uint8)


def plain_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts without punctuation, and where each text begins in them.

    `lower` puts A-Z in lower case; anything more is up to the caller.
    """
    plain = _LOWER if lower else _PLAIN
    found, counts = [], np.zeros(len(texts), np.int64)
    for data, bounds, rows in blocks(texts):
        hashes, before = words(plain[data], bounds)
        found.append(hashes)
        counts[rows] += np.diff(before)
    return np.concatenate([*found, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum(counts)])


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling (Karp-Rabin) hash of every run of n words."""
    size = max(0, len(hashes) - n + 1)
    rolled = np.zeros(size, np.uint64)
    for i in range(n):
        rolled = rolled * np.uint64(0x100000001B3) + hashes[i:i + size]
    rolled *= _STEP
    return (rolled ^ (rolled >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
