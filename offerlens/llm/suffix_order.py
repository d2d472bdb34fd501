"""Sorted suffixes of many short texts, built column by column.

All texts are read from their last symbol to their first.  Each round puts one more
symbol of every text in front of its suffix and inserts these suffixes into the
Burrows-Wheeler transform of the collection.  A suffix's place follows from the symbols
that stand before the place of the suffix it extends, so no suffixes are ever compared.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256


def _places(transform: np.ndarray, at: np.ndarray, symbols: int) -> np.ndarray:
    """Place, among all suffixes that are not empty, of those that extend the suffixes ``at``."""
    blocks = -(-len(transform) // BLOCK)
    cut = np.full(blocks * BLOCK, symbols, dtype=np.int64)
    cut[:len(transform)] = transform
    cut = cut.reshape(blocks, BLOCK)
    keys = cut + np.arange(blocks)[:, None] * (symbols + 1)
    counts = np.bincount(keys.ravel(), minlength=blocks * (symbols + 1)).reshape(blocks, symbols + 1)
    upto = np.cumsum(counts, axis=0)
    smaller = np.cumsum(upto[-1]) - upto[-1]
    symbol, block = transform[at], at // BLOCK
    inside = (cut[block] == symbol[:, None]) & (np.arange(BLOCK) < (at % BLOCK)[:, None])
    return smaller[symbol] + (upto - counts)[block, symbol] + inside.sum(axis=1)


def sorted_suffixes(text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Start in ``text`` of every suffix, in the order of their bytes.

    ``text`` holds the texts one after the other; none is empty.  A suffix ends with its
    text, and equal suffixes come in the order of their texts.  The work grows with the
    size of the collection times the length of its longest text.
    """
    used = np.flatnonzero(np.bincount(text, minlength=256))
    symbols, count, ends = len(used), len(lengths), np.cumsum(lengths)
    # The number after the last symbol marks suffixes that are whole texts.
    coded = np.searchsorted(used, np.arange(256)).astype(np.int16)[text]
    transform, at, row, done = coded[ends - 1], np.arange(count), np.arange(count), 0
    while len(row):
        done += 1
        places = count + _places(transform, at, symbols)
        order = places.argsort()
        places, row = places[order], row[order]
        goes_on = lengths[row] > done
        before = np.where(goes_on, coded[ends[row] - 1 - done * goes_on], symbols)
        kept = np.ones(len(transform) + len(row), dtype=bool)
        kept[places] = False
        longer = np.empty(len(kept), dtype=np.int16)
        longer[kept], longer[places] = transform, before
        transform, at, row = longer, places[goes_on], row[goes_on]
    # The finished transform leads from each suffix to the one that is a symbol longer.
    leads_to = np.empty(len(transform), dtype=np.int64)
    leads_to[transform.argsort(kind="stable")] = np.arange(count, count + len(transform))
    starts, at, row, done = np.empty(len(transform), dtype=np.int64), np.arange(count), np.arange(count), 0
    while len(row):
        done += 1
        at = leads_to[at]
        starts[at] = ends[row] - done
        goes_on = lengths[row] > done
        at, row = at[goes_on], row[goes_on]
    return starts[count:]


def later_repeats(text: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Starts, ascending, of the ``size``-byte strings that also start earlier in ``text``.

    Strings lie within one of the texts.  Neighbours in the order of suffixes with a
    common prefix of ``size`` bytes hold the same string.
    """
    starts = sorted_suffixes(text, lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = starts[starts + size <= ends[starts]]
    if not len(starts):
        return starts
    strings, new = np.lib.stride_tricks.sliding_window_view(text, size), np.ones(len(starts), dtype=bool)
    for first in range(1, len(starts), 1 << 16):
        part = starts[first - 1:first + (1 << 16)]
        held = strings[part]
        new[first:first + (1 << 16)] = (held[1:] != held[:-1]).any(axis=1)
    earliest = np.minimum.reduceat(starts, np.flatnonzero(new))[np.cumsum(new) - 1]
    return np.sort(starts[starts != earliest])
