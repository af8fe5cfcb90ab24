"""Hashes of words and word windows, computed on whole texts with numpy."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time; longer texts are cut between words, so memory stays bounded.
SLICE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_PLACES = np.random.default_rng(12).integers(1, 1 << 62, 64, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        with np.errstate(over="ignore"):
            _powers["up"] = np.cumprod(np.full(size, _ODD))
            _powers["down"] = np.cumprod(np.full(size, inverse))
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash for each word between ASCII white space; ``lower`` folds A-Z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= SLICE:
        return _hashes(data, lower)
    found, start = [], 0
    while start < len(data):
        end = start + SLICE
        while end < len(data) and not (gaps := np.flatnonzero(_SPACE[data[end:end + SLICE]])).size:
            end += SLICE  # a word longer than a slice
        end = end + int(gaps[0]) if end < len(data) else len(data)
        found.append(_hashes(data[start:end], lower))
        start = end
    return np.concatenate(found)


def _hashes(data: np.ndarray, lower: bool) -> np.ndarray:
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_table(max(4096, 1 << int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[_LOWER[data] if lower else data] * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, at most 64; none if there are fewer words."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += words[k:k + count] * _PLACES[k]
    return mixed(total)
