"""Rolling hashes over numpy arrays, shared by the operators that compare text windows.

Equal windows always hash alike, in every process and on every run. Two different windows
share a 64-bit hash with a probability near 2**-64.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK = 1 << 16  # windows hashed at a time, so that the work arrays stay in the CPU's cache


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def mix_all(values: np.ndarray) -> None:
    """Like :func:`mix`, but in place and with little memory beside a long array."""
    for at in range(0, len(values), _CHUNK):
        values[at : at + _CHUNK] = mix(values[at : at + _CHUNK])


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def window_sums(codes: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, one polynomial sum per window of that many consecutive codes.

    ``codes`` are 64-bit codes, or bytes as ``uint8``. Sums over 1, 2, 4, ... codes are built
    by doubling and joined by the binary digits of each width. Pass the sums through
    :func:`mix` before using their bits as a hash.
    """
    n, longest = len(codes), max(widths)
    out = [np.empty(max(0, n - w + 1), np.uint64) for w in widths]
    for at in range(0, n, _CHUNK):
        power, length = codes[at : at + _CHUNK + longest - 1], 1
        if power.dtype == np.uint8:
            power = _BYTE_CODES[power]
        joined = [0] * len(widths)
        while True:
            shift = np.uint64(pow(_MULTIPLIER, length, 1 << 64))
            for k, width in enumerate(widths):
                if width & length:
                    here = out[k][at : at + _CHUNK]
                    part = power[joined[k] : joined[k] + len(here)]
                    if joined[k]:
                        here *= shift
                        here += part
                    else:
                        here[:] = part
                    joined[k] += length
            if length * 2 > longest or len(power) <= length:
                break
            power = power[:-length] * shift + power[length:]
            length *= 2
    return out


def words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit code of every word: every run of bytes other than the space."""
    text = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(text != 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    # Each byte is weighted by its place in the data, and each word's sum is set back to place 0.
    codes = _BYTE_CODES[text]
    codes[text == 32] = 0
    codes *= np.cumprod(np.full(len(text), _MULTIPLIER, np.uint64))
    back = np.cumprod(np.full(len(text), pow(_MULTIPLIER, -1, 1 << 64), np.uint64))[starts]
    return starts, ends, mix(np.add.reduceat(codes, starts) * back)


def places_in(lengths: np.ndarray) -> np.ndarray:
    """For rows of these lengths laid end to end, each item's place within its own row."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Which items lie in a window of ``width`` items that starts at a place marked in ``starts``."""
    steps = np.zeros(len(starts) + width, np.int32)
    steps[: len(starts)] += starts
    steps[width:] -= starts
    return np.cumsum(steps)[: len(starts)] > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])]


class Groups:
    """Equal values of an array brought together: distinct ``keys`` and the ``sizes`` of their groups."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values)
        ordered = values[self.order]
        self.firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        self.keys, self.sizes = ordered[self.firsts], np.diff(self.firsts, append=len(ordered))

    def least(self, numbers: np.ndarray) -> np.ndarray:
        """For each key, the smallest of the numbers that stand beside its values."""
        return np.minimum.reduceat(numbers[self.order], self.firsts) if len(self.firsts) else numbers[:0]

    def spread(self, by_key: np.ndarray) -> np.ndarray:
        """Something known for each key, for each value in its first order."""
        out = np.empty(len(self.order), by_key.dtype)
        out[self.order] = np.repeat(by_key, self.sizes)
        return out
