"""Fast similarity sketches: one hashed minimum in each of ``size`` bins.

In round ``i`` every element of a set goes to a hashed bin with the value
``i`` plus a hashed fraction, and a bin keeps its least value.  Large sets fill
all bins in the first round or two; after ``size`` rounds an element goes to
each bin in turn, so every bin fills after ``2 * size`` rounds at the latest.
Two sets agree in a bin with a chance equal to their Jaccard similarity, with
the concentration of independent minima, at a cost close to the set's size.
"""

from __future__ import annotations

import numpy as np

from snaplake.llm.words import mix

_STEP = 0x9E3779B97F4A7C15


def sketch(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` values for each set; empty sets have no meaning in it.

    Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``, 64-bit hashes.
    """
    sets = len(bounds) - 1
    bins = np.full((sets, size), ~np.uint64(0), np.uint64)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(sets), counts)
    open_sets = counts > 0
    for turn in range(2 * size):
        here = elements
        if turn:
            keep = open_sets[owner]
            elements, owner = elements[keep], owner[keep]
            here = elements
        if not len(here):
            break
        hashed = mix(here + np.uint64((turn + 1) * _STEP % (1 << 64)))
        # The turn leads the value: an earlier round's value is always less.
        value = (hashed >> np.uint64(16)) | np.uint64(turn << 48)
        if turn < size:
            spot = ((hashed & np.uint64(0xFFFF)) * np.uint64(size) >> np.uint64(16)).astype(np.int64)
        else:
            spot = np.full(len(here), turn - size)
        np.minimum.at(bins.reshape(-1), owner * size + spot, value)
        open_sets = open_sets & (bins == ~np.uint64(0)).any(1)
    return bins


def band_keys(bins: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each run of ``rows`` bins, different from band to band."""
    sets, size = bins.shape
    bands = size // rows
    parts = bins[:, :bands * rows].reshape(sets, bands, rows)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[None], sets, 0)
    for k in range(rows):
        keys = mix(keys * np.uint64(_STEP) + parts[:, :, k])
    return keys
