"""Simple-8b coding of token ids: each 64-bit word packs as many ids as fit.

The top four bits of a word select how many ids it holds and how wide each is; the other
60 bits hold the ids, lowest first.  An id over 60 bits is an escape: its word holds a
position in a list of raw ids kept beside the words.
"""

from __future__ import annotations

import numpy as np

#: (ids, bits of each) per selector, in selector order.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60))
ESCAPE = 15
_COUNTS = np.array([n for n, _ in LAYOUTS] + [0, 1], np.int64)


_LIMITS = np.array([1 << bits for _, bits in LAYOUTS], np.uint64)
#: The first layout wide enough, for every id of up to 17 bits.
_NEEDED = np.searchsorted(_LIMITS, np.arange(1 << 17, dtype=np.uint64), side="right").astype(np.uint8)


def _widths(ids: np.ndarray) -> np.ndarray:
    """The first layout that is wide enough for each id."""
    if int(ids.max()) < len(_NEEDED):
        return _NEEDED[ids]
    return np.searchsorted(_LIMITS, ids, side="right").astype(np.uint8)


def _word_starts(step: np.ndarray) -> np.ndarray:
    """The positions reached from 0 by stepping on by each position's own step."""
    n = len(step)
    following = np.minimum(np.arange(n + 1) + np.append(step, 0), n)
    far = following
    for _ in range(4):
        far = far[far]  # 2, 4, 8, 16 steps at once
    far, at, row = memoryview(far), 0, []
    while at < n:
        row.append(at)
        at = far[at]
    rows = [np.array(row, np.int64)]
    while len(rows) < 16:
        rows.append(following[rows[-1]])
    starts = np.stack(rows, 1).ravel()
    return starts[:np.searchsorted(starts, n)]


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escaped ids), both unsigned 64-bit, for an array of ids."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    # the smallest layout that fits each id; a layout fits at i if no id it would hold needs a later one
    need = np.concatenate([_widths(ids), np.zeros(64, np.uint8)])
    longest = {1: need}
    while 2 * max(longest) <= 60:
        k = max(longest)
        longest[2 * k] = np.maximum(longest[k], np.concatenate([longest[k][k:], np.zeros(k, np.uint8)]))
    layout = np.full(n, ESCAPE, np.uint8)
    for s in range(len(LAYOUTS) - 1, -1, -1):
        count = LAYOUTS[s][0]
        k = 1 << (count.bit_length() - 1)
        too_wide = np.maximum(longest[k][:n], longest[k][count - k:count - k + n]) > s
        layout = np.minimum(layout, too_wide * np.uint8(ESCAPE) + np.uint8(s))
    starts = _word_starts(_COUNTS[layout])
    chosen = layout[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        count, bits = LAYOUTS[s]
        for j in range(count):
            words[rows] |= padded[starts[rows] + j] << np.uint64(j * bits)
    return words, ids[starts[chosen == ESCAPE]]


def decode(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode` packed into ``words`` and ``escaped``."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            out[starts[rows]] = escaped
            continue
        count, bits = LAYOUTS[s]
        mask = np.uint64((1 << bits) - 1)
        for j in range(count):
            out[starts[rows] + j] = (words[rows] >> np.uint64(j * bits)) & mask
    return out[:n]
