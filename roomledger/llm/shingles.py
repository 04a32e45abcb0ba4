"""Word shingles of whole texts as 64-bit fingerprints, computed a text at a time.

A text's A-Z are lower-cased and its words are the runs of characters other
than ASCII white space.  Every run of ``width`` words is one shingle; a text
with fewer words has its whole word sequence as one; a text without words has
none.

A shingle's fingerprint is a polynomial hash over its bytes, taken from
running sums, so a text costs a few vectorised passes however many shingles
it has.  Two shingles that differ share a fingerprint with odds of about one
in 2**60.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
# Texts are hashed in stretches of so many words, which bounds the memory for huge ones.
STRETCH = 200_000
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers, _inverses
    if len(_powers) < size:
        length = 1 << (size - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of splitmix64); one order per salt."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers, ascending; sorting is far quicker than ``np.unique``, which hashes them."""
    numbers = np.sort(numbers)
    first = np.ones(len(numbers), bool)
    np.not_equal(numbers[1:], numbers[:-1], out=first[1:])
    return numbers[first]


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _stretch_hashes(words: list[bytes], width: int) -> np.ndarray:
    data = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    first, last = starts[: len(words) - width + 1], ends[width - 1:]
    return mix((sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64))


def shingle_sequence(words: list[bytes], width: int = WIDTH) -> np.ndarray:
    """Fingerprints of the shingles in text order, repeats included."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= width:
        return _stretch_hashes(words, len(words))
    return np.concatenate([_stretch_hashes(words[at: at + STRETCH + width - 1], width)
                           for at in range(0, len(words) - width + 1, STRETCH)])


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit fingerprints."""
    return distinct(shingle_sequence(words_of(text), width))
