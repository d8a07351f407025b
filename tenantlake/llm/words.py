"""Hashing the words of whole Arrow text columns at once.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return. All hashes are 64 bits wide and
the same in every process, so they can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = [9, 10, 11, 12, 13, 32]
# Texts are worked on in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_BYTES of text, or of one row; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), "").cast(pa.large_string()))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset where each begins (one more at the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


class WordHasher:
    """Hashes of words and of runs of words; made once per task."""

    def __init__(self, fold_case: bool = False, separators: Iterable[int] = SEPARATORS):
        self.table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if fold_case:
            self.table[ord("A") : ord("Z") + 1] = self.table[ord("a") : ord("z") + 1]
        self.separator = np.zeros(256, bool)
        self.separator[list(separators)] = True
        self.up = self.down = np.ones(0, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), BLOCK_BYTES + 1)
            self.up, self.down = (np.cumprod(np.where(np.arange(size) > 0, np.uint64(b), np.uint64(1))) for b in (BASE, INVERSE))
        return self.up, self.down

    def bounds(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the texts, first and past-last byte of every word, and the first word of each text (one more at the end)."""
        raw, offsets = text_bytes(texts)
        word = ~self.separator[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~word[:-1]
        after[:-1] |= ~word[1:]
        starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
        return raw, starts, ends, np.searchsorted(starts, offsets)

    def words(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per word."""
        out, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            first = starts[at]
            stop = max(at + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
            up, down = self._powers(ends[stop - 1] - first + 1)
            part = raw[first : ends[stop - 1]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.table[part] * up[: len(part)])])
            s, e = starts[at:stop] - first, ends[at:stop] - first
            out[at:stop] = (sums[e] - sums[s]) * down[s]
            at = stop
        return mix(out)

    def __call__(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """One hash per word of all texts, and the first word of each text (one more at the end)."""
        raw, starts, ends, first = self.bounds(texts)
        return self.words(raw, starts, ends), first

    def runs(self, words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """One hash for each run of words from ``start`` up to ``stop``; runs of other lengths hash apart."""
        up, down = self._powers(len(words) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])
        return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64) * np.uint64(INVERSE))


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Every word at which ``size`` consecutive words of one text begin."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
