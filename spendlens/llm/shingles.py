"""Hashed word shingles of whole texts, computed for many texts at once with NumPy."""

from __future__ import annotations

from functools import cache

import numpy as np

SPACES = b" \t\n\v\f\r"
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)  # splitmix64's multipliers
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random odd value per byte, and which bytes separate words."""
    separates = np.zeros(256, bool)
    separates[list(SPACES)] = True
    return mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1), separates


TEXT_BYTES_AT_ONCE, HELD_POWERS = 1 << 20, 1 << 21
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, length: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept for later calls unless a very long text asks for them."""
    held = _powers.get(name)
    if held is None or len(held) < length:
        steps = np.full(max(length, TEXT_BYTES_AT_ONCE), base, np.uint64)
        steps[0] = 1
        held = np.cumprod(steps)
        if length <= HELD_POWERS:
            _powers[name] = held
    return held[:length]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words per text); A-Z count as a-z and words end at ASCII white space."""
    data = b" ".join([*texts, b""]).lower()
    codes = np.frombuffer(data, np.uint8)
    values, separates = _tables()
    gaps = separates[codes]
    edges = np.flatnonzero(np.diff(gaps, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    # A word's polynomial hash is a difference of prefix sums, shifted back to position 0.
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values[codes] * _power("up", _BASE, len(codes)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", pow(_BASE, -1, 1 << 64), len(codes) + 1)[starts])
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_hashes(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Hashes of each text's runs of ``width`` words, in order, repeats included.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    out, first, size = [], 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= TEXT_BYTES_AT_ONCE or end == len(texts):
            out += _shingle_hashes(texts[first:end], width)
            first, size = end, 0
    return out


def _shingle_hashes(texts: list[bytes], width: int) -> list[np.ndarray]:
    words, counts = word_hashes(texts)
    runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        runs = mix(runs + words[k:k + len(runs)])
    out, at = [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(runs[at:at + n - width + 1])
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for h in words[at:at + n]:
                whole = mix(whole + h)
            out.append(whole)
        at += n
    return out
