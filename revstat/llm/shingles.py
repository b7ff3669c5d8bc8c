"""Vectorised word shingles and MinHash signatures of Arrow text columns.

Words are runs of characters other than the six ASCII white-space characters,
with A-Z lower-cased.  A shingle is five consecutive words; a shorter text has
its whole word sequence as its only shingle.  Everything works on the UTF-8
bytes of a batch, so no Python string is built per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WIDTH = 5
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, _BLOCK + 1)
_INV = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words of one text, in order."""
    n = len(raw)
    if n == 0:
        return np.zeros(0, np.uint64)
    solid = ~_SPACE[raw]
    edge = np.flatnonzero(np.diff(solid)) + 1
    starts = edge[solid[edge]]
    ends = edge[~solid[edge]]
    if solid[0]:
        starts = np.concatenate([[0], starts])
    if solid[-1]:
        ends = np.concatenate([ends, [n]])
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    # Powers repeat every _BLOCK bytes; a word over a block's edge still gets one fixed sum below.
    if n <= _BLOCK:
        np.cumsum(_BYTE[raw] * _POW[:n], out=total[1:])
        h = (total[ends] - total[starts]) * _INV[starts]
    else:
        h = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
            if ends[to - 1] - low > _BLOCK:  # one word longer than a block
                part, value = raw[low : ends[at]], np.uint64(0)
                for i in range(0, len(part), _BLOCK):
                    cut = part[i : i + _BLOCK]
                    value = mix(np.array([value], np.uint64))[0] + (_BYTE[cut] * _POW[: len(cut)]).sum(dtype=np.uint64)
                h[at] = value
                at += 1
                continue
            part = raw[low : ends[to - 1]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE[part] * _POW[: len(part)], out=total[1:])
            h[at:to] = (total[ends[at:to] - low] - total[starts[at:to] - low]) * _INV[starts[at:to] - low]
            at = to
    return mix(h + (ends - starts).astype(np.uint64))


def shingle_set(raw: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit shingle hashes of one text; empty without words."""
    w = word_hashes(raw)
    if len(w) == 0:
        return w
    k = min(WIDTH, len(w))
    h = w[: len(w) - k + 1].copy()
    for i in range(1, k):
        h = h * np.uint64(_BASE) + w[i : len(w) - k + 1 + i]
    return np.unique(mix(h + np.uint64(k)))


class MinHash:
    """``bands * rows`` universal hash minima over 32-bit shingle values."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        n = bands * rows
        self.bands, self.rows = bands, rows
        self.a = (rng.integers(0, 2**32, n, dtype=np.uint32) | np.uint32(1))[:, None]
        self.b = rng.integers(0, 2**32, n, dtype=np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        out = np.full(len(self.a), 2**32 - 1, np.uint32)
        for i in range(0, len(x), 2048):
            np.minimum(out, (x[i : i + 2048] * self.a + self.b).min(axis=1), out=out)
        return out

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One signed 64-bit key per band, different between bands."""
        rows = signature.reshape(self.bands, self.rows).astype(np.uint64)
        h = np.arange(1, self.bands + 1, dtype=np.uint64)
        for i in range(self.rows):
            h = mix(h * np.uint64(_BASE) + rows[:, i])
        return h.view(np.int64)
