"""Words of whole text columns, found and hashed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; all six are single bytes in UTF-8, so words
are found in the Arrow buffer itself, without a Python string for each text.

Work goes through a text column block by block, so memory follows the block
size and the number of words, not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handed to numpy in runs of about so many bytes.
CHUNK_BYTES = 4 << 20
_BLOCK = 1 << 18
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(int(_PRIME), _BLOCK + 1)
_INVERSES = _powers(pow(int(_PRIME), -1, 1 << 64), _BLOCK + 1)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@dataclass
class Words:
    """The words of some texts: byte positions in ``data`` and each text's range.

    Text ``i`` has the words ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, with A-Z as a-z if ``lower``.

        The words must stand in the order of the text.
        """
        codes = _CODES[_LOWER] if lower else _CODES
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            base = int(self.start[at])
            to = int(np.searchsorted(self.end, base + _BLOCK, "right"))
            if to <= at:  # a word longer than a block
                out[at] = _long_hash(codes[self.data[base:int(self.end[at])]])
                at += 1
                continue
            sums = np.zeros(int(self.end[to - 1]) - base + 1, np.uint64)
            np.cumsum(codes[self.data[base:base + len(sums) - 1]] * _POWERS[:len(sums) - 1],
                      out=sums[1:])
            start, end = self.start[at:to] - base, self.end[at:to] - base
            out[at:to] = (sums[end] - sums[start]) * _INVERSES[start]
            at = to
        return mix(out)


def _long_hash(codes: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(codes), _BLOCK):
        part = codes[at:at + _BLOCK]
        total += int((part * _POWERS[:len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * int(_POWERS[_BLOCK]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that touch without a space
    begins[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def chunks(batch: pa.RecordBatch, column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each ``width`` consecutive words of one text, and each text's range of them.

    A text with fewer words has none.
    """
    counts = np.maximum(np.diff(first) - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    rows = max(len(hashes) - width + 1, 0)
    joined = np.zeros(rows, np.uint64)
    for k in range(width):
        joined *= _PRIME
        joined += hashes[k:k + rows]
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return mix(joined[at]), bounds
