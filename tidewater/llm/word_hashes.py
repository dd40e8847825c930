"""Hashes of the words of many texts at once, in numpy.

Words are runs of anything but ASCII white space.  A word's 64-bit hash is the sum
of its bytes times a fixed random multiplier per position, mixed at the end.  It
depends on the word alone, never on the process or the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PIECE = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finisher of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _hash_piece(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in a run of bytes."""
    inside = _IS_WORD[text]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    parts = (text[inside].astype(np.uint64) + np.uint64(1)) * _multipliers(int(lengths.max()))[place]
    return mix(np.add.reduceat(parts, first)), starts


def hash_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in one array, and the bounds of each text in it."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    if lower:
        joined = _LOWER[joined]
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = min(at + _PIECE, len(joined))
        while end < len(joined) and _IS_WORD[joined[end]]:
            end += 1
        h, s = _hash_piece(joined[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.searchsorted(np.concatenate(starts), np.concatenate([[0], ends]))
    return np.concatenate(hashes), bounds


def text_groups(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[list[bytes]]:
    """The texts in order, as UTF-8 (null as empty), in groups of bounded size."""
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py() or b""
        if group and size + len(value) > max_bytes:
            yield group
            group, size = [], 0
        group.append(value)
        size += len(value)
    if group:
        yield group


_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def run_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether the run stays in its text.

    Sums of words times powers of a constant give every run from two running totals,
    whatever its length.
    """
    powers = np.full(len(words) + 1, _STEP, np.uint64)
    back = np.full(len(words), _BACK, np.uint64)
    powers[0] = 1
    powers, back = np.cumprod(powers), np.cumprod(back) * np.uint64(_STEP)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * back)])
    end = np.minimum(np.arange(length, length + len(words)), len(words))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    return mix((total[end] - total[:-1]) * powers[:-1]), left >= length


def sliding(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """``combine`` (minimum or maximum) over every ``width`` neighbouring values."""
    span, out = 1, values
    while 2 * span <= width:
        out = combine(out[:len(out) - span], out[span:])
        span *= 2
    rest = width - span
    return combine(out[:len(out) - rest], out[rest:]) if rest else out
