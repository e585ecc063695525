"""Words of Arrow text columns as 64-bit hashes, computed on whole byte buffers.

Splitting billions of words into Python strings costs far more than anything done
with them afterwards. The functions here find and hash all words of a batch with a
few numpy passes over its UTF-8 bytes. Word boundaries are always ASCII, so bytes
and characters agree on where a word starts and ends.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; keeps the 8-byte-per-byte intermediates inside CPU caches.
CHUNK = 1 << 16
# Words of more bytes are hashed by a digest, as long words can be built to have equal sums.
SUMMED = 512

_BASE = 0x9E3779B97F4A7C15 | 5
_GRAM = 0xD1B54A32D192ED03 | 5
_M64 = (1 << 64) - 1


def _table(is_word, lower: bool) -> np.ndarray:
    """Byte -> folded byte plus one, with 0 for separators; UTF-8 has no byte 255."""
    table = np.zeros(256, np.uint8)
    for b in range(255):
        c = b + 32 if lower and 65 <= b <= 90 else b
        if is_word(c):
            table[b] = c + 1
    return table


# Runs of anything but ASCII white space, as written and with A-Z lower-cased.
PLAIN = _table(lambda c: c != 32 and not 9 <= c <= 13, lower=False)
PLAIN_LOWER = _table(lambda c: c != 32 and not 9 <= c <= 13, lower=True)
# Runs of ASCII letters and digits and all non-ASCII characters, A-Z lower-cased.
ALNUM_LOWER = _table(lambda c: 48 <= c <= 57 or 97 <= c <= 122 or c >= 128, lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.n = base, 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.n:
            self.n = max(n, 2 * self.n, CHUNK)
            out = []
            for b in (self.base, pow(self.base, -1, 1 << 64)):
                p = np.full(self.n, b & _M64, np.uint64)
                p[0] = 1
                out.append(np.cumprod(p, dtype=np.uint64))
            self.up, self.down = out
        return self.up, self.down


_bytes, _words = _Powers(_BASE), _Powers(_GRAM)


@dataclass
class Words:
    """All words of a column, one text after the other."""

    hashes: np.ndarray  # uint64 per word
    first: np.ndarray  # index of each text's first word, plus the total
    start: np.ndarray  # byte where each word starts in ``data``
    end: np.ndarray  # byte after each word
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # byte where each text starts, plus the total

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text offsets of a string column; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def _cut(folded: np.ndarray, breaks: np.ndarray) -> int:
    """Where the last complete word of a chunk ends; 0 if one word fills it."""
    gap = folded[::-1] == 0
    last = len(folded) - int(gap.argmax()) if gap.any() else 0
    return max(last, int(breaks[-1]) if len(breaks) else 0)


def words(column: pa.Array, table: np.ndarray) -> Words:
    """Find and hash every word of every text in ``column``."""
    data, offsets = text_bytes(column)
    edges = np.unique(offsets)
    starts, ends, hashes = [], [], []
    lo, size = 0, CHUNK
    while lo < len(data):
        hi = min(len(data), lo + size)
        folded = table[data[lo:hi]]
        breaks = edges[np.searchsorted(edges, lo, "right") : np.searchsorted(edges, hi, "right")] - lo
        if hi < len(data):
            keep = _cut(folded, breaks)
            if keep == 0:  # one word is longer than the chunk
                size *= 2
                continue
            folded, breaks = folded[:keep], breaks[breaks < keep]
        else:
            breaks = breaks[breaks < len(folded)]
        n = len(folded)
        inside = folded != 0
        before = np.empty(n, bool)
        before[0], before[1:] = False, inside[:-1]
        before[breaks] = False
        after = np.empty(n, bool)
        after[-1], after[:-1] = False, inside[1:]
        after[breaks - 1] = False
        s, e = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        up, down = _bytes.upto(n)
        terms = folded * up[:n]
        sums = np.cumsum(terms, dtype=np.uint64)
        h = (sums[e] - sums[s] + terms[s]) * down[s]
        h = mix(h + (e - s + 1).astype(np.uint64) * np.uint64(_GRAM))
        for i in np.flatnonzero(e - s >= SUMMED):
            h[i] = int.from_bytes(blake2b(folded[s[i] : e[i] + 1].tobytes(), digest_size=8).digest(), "little")
        hashes.append(h)
        starts.append(s + lo)
        ends.append(e + (lo + 1))
        lo, size = lo + n, CHUNK
    cat = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = cat(starts, np.int64)
    return Words(cat(hashes, np.uint64), np.searchsorted(start, offsets), start, cat(ends, np.int64), data, offsets)


def spans(hashes: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hash of ``length`` consecutive words from each ``start``; equal word runs hash alike."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    up, down = _words.upto(len(hashes))
    terms = hashes * up[: len(hashes)]
    sums = np.cumsum(terms, dtype=np.uint64)
    last = start + length - 1
    return mix((sums[last] - sums[start] + terms[start]) * down[start] + np.asarray(length, np.uint64))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20):
    """Parts of a batch whose texts hold about ``limit`` bytes; a longer text comes alone."""
    _, offsets = text_bytes(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi
