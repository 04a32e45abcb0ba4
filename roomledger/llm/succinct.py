"""Sorted tables of integers, in Elias-Fano form or as lists, in files that tasks map into memory.

A table is written in parts, each by one task, and read where it lies: a lookup
touches a few bytes, however large the table is.
"""

from __future__ import annotations

import json
import mmap
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from roomledger.session import new_run_dir

_HEADER = 4_096
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_ZEROS = (8 - _BITS.sum(1)).astype(np.uint8)  # of each byte
#: Where each byte has its first, second ... zero, counted from 1.
_NTH_ZERO = np.array([[0, *np.flatnonzero(bits == 0), *[0] * int(bits.sum())] for bits in _BITS])


def encode(keys: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a part: keys ascending and distinct, one value for each.

    A key's distance to the first one, without its last ``shift`` bits, is a bucket
    number: ``high`` has a one for each entry and a zero where a bucket ends, so that
    entry counts never fall; ``zeros`` counts the buckets ended before each 64 bits.
    There are about as many buckets as entries.  ``low`` has the last bytes of each
    distance, which tell the entries of a bucket apart.
    """
    first = keys[0]
    gaps = (keys - first).astype(np.uint64)
    shift = (int(gaps[-1]) // len(keys)).bit_length()
    width = -(-shift // 8)
    buckets = (gaps >> np.uint64(shift)).astype(np.int64)
    bits = np.zeros(-(-(len(keys) + int(buckets[-1]) + 1) // 64) * 64, np.uint8)
    bits[buckets + np.arange(len(keys))] = 1
    zeros = np.cumsum(64 - bits.reshape(-1, 64).sum(1, dtype=np.int64))
    return {"first": np.array([first], np.int64), "shift": np.array([shift]), "low": gaps.view(np.uint8).reshape(-1, 8)[:, :width].copy(),
            "high": np.packbits(bits), "zeros": np.append(0, zeros[:-1]),
            "values": values.astype(np.min_scalar_type(int(values.max())))}


def search(part: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many entries of the part are smaller than each key, and whether the next one is the key."""
    low, size = part["low"], len(part["low"])
    gaps = keys - part["first"][0]
    width = low.shape[1]
    buckets = gaps >> part["shift"][0]
    smaller, found = np.where(gaps < 0, 0, size), np.zeros(len(keys), bool)
    inside = np.flatnonzero((gaps >= 0) & (buckets < len(part["high"]) * 8 - size))
    wanted, buckets = gaps[inside] & ((1 << (8 * width)) - 1 if width < 8 else -1), buckets[inside]

    def begins(bucket: np.ndarray) -> np.ndarray:
        """The entries before a bucket: ones before the zero that ends the one in front."""
        word = np.maximum(np.searchsorted(part["zeros"], bucket, "left") - 1, 0)
        bits = part["high"].reshape(-1, 8)[word]
        ended = np.cumsum(_ZEROS[bits], axis=1, dtype=np.uint8)
        left = (bucket - part["zeros"][word]).astype(np.uint8)  # 64 at most
        byte, row = (ended >= left[:, None]).argmax(1), np.arange(len(bucket))
        own = bits[row, byte]
        at = 64 * word + 8 * byte + _NTH_ZERO[own, left + _ZEROS[own] - ended[row, byte]] + 1
        return np.where(bucket > 0, at - bucket, 0)

    at, end = begins(buckets), np.minimum(begins(buckets + 1), size)

    def low_part(places: np.ndarray) -> np.ndarray:
        found = np.zeros(len(places), np.int64)
        for i in range(width):
            found |= low[places, i].astype(np.int64) << (8 * i)
        return found

    last = end.copy()
    while len(left := np.flatnonzero(at < end)):  # halve what is left of each bucket
        middle = (at[left] + end[left]) // 2
        less = low_part(middle) < wanted[left]
        at[left[less]] = middle[less] + 1
        end[left[~less]] = middle[~less]
    smaller[inside] = at
    some = np.flatnonzero(at < last)
    found[inside[some]] = low_part(at[some]) == wanted[some]
    return smaller, found


def find(part: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's place in the part, or -1."""
    smaller, found = search(part, keys)
    return np.where(found, smaller, -1)


def encode_lists(highs: np.ndarray, lows: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a part whose highs are nearly all there, from 0: the lows that each high has.

    ``starts`` points at the first low of each high, and never falls; ``lower`` has the
    last 16 bits of each low and ``upper`` the others.
    """
    upper = lows >> 16
    return {"starts": np.append(0, np.cumsum(np.bincount(highs))).astype(np.min_scalar_type(len(highs))),
            "lower": (lows & 0xFFFF).astype(np.uint16), "upper": upper.astype(np.min_scalar_type(int(upper.max())))}


def find_in_lists(part: dict[str, np.ndarray], highs: np.ndarray, lows: np.ndarray) -> np.ndarray:
    """Each (high, low) pair's place in the part, or -1."""
    starts, lower, upper = part["starts"], part["lower"], part["upper"]
    places = np.full(len(highs), -1, np.int64)

    def low(at: np.ndarray) -> np.ndarray:
        return lower[at] | upper[at].astype(np.int64) << 16

    left = np.flatnonzero(highs < len(starts) - 1)
    at = starts[highs[left]].astype(np.int64)
    size = starts[highs[left] + 1] - at
    left, at, size = (x[size > 0] for x in (left, at, size))
    wanted = lows[left]
    while len(left):  # halve what is left of each list, until one low is
        if 2 * np.count_nonzero(one := size == 1) >= len(left):
            found = low(at[one]) == wanted[one]
            places[left[one][found]] = at[one][found]
            left, at, wanted, size = (x[~one] for x in (left, at, wanted, size))
        half = size >> 1
        at += half * (low(at + half) <= wanted)
        size -= half
    return places


def _save(uri: str, arrays: dict[str, np.ndarray]) -> None:
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    described = [(name, str(a.dtype), a.shape) for name, a in arrays.items()]
    with system.open_output_stream(path, compression=None) as file:
        file.write(json.dumps(described).encode().ljust(_HEADER))
        for array in arrays.values():
            data = np.ascontiguousarray(array).tobytes()
            file.write(data + b"\0" * (-len(data) % 64))


@lru_cache(maxsize=256)
def _open(uri: str) -> dict[str, np.ndarray]:
    """A part's arrays, mapped from its file; one that is not on this machine is copied first."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        with system.open_input_stream(path) as source, tempfile.TemporaryFile() as file:
            while block := source.read(1 << 24):
                file.write(block)
            file.flush()
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    arrays, at = {}, _HEADER
    for name, dtype, shape in json.loads(data[:_HEADER]):
        count = int(np.prod(shape))
        arrays[name] = np.frombuffer(data, dtype, count, at).reshape(shape)
        size = count * np.dtype(dtype).itemsize
        at += size + -size % 64
    return arrays


@dataclass(frozen=True)
class Ranges:
    """How (high, low) keys are dealt to parts: where each part starts, and how many lows a high has.

    Inside a part a key is one number, counted from the part's first high, so that
    neither number limits the size of a whole table.
    """

    highs: np.ndarray
    lows: np.ndarray
    span: int

    def place(self, highs: np.ndarray, lows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of each key, and the key inside the part."""
        owner = np.searchsorted(self.highs, highs, "right") - 1
        before = np.flatnonzero((highs == self.highs[owner]) & (lows < self.lows[owner]))
        # Complex numbers are ordered by their first part and then by their second one.
        owner[before] = np.searchsorted(self.highs + 1j * self.lows, highs[before] + 1j * lows[before], "right") - 1
        return owner.astype(np.int32), (highs - self.highs[owner]) * self.span + lows


def by_part(owner: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places where it does."""
    order = np.argsort(owner.astype(np.min_scalar_type(int(owner.max(initial=0)))), kind="stable")  # quick on short numbers
    ends = np.append(np.flatnonzero(np.diff(owner[order], prepend=-1)), len(owner))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield int(owner[order[a]]), order[a:b]


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as the bytes of the same rank side by side, which compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


class Table:
    """A written table: how its keys are dealt, and the file and size of each part."""

    def __init__(self, ranges: Ranges, parts: dict[int, tuple[str, int]]):
        self.ranges = ranges
        self.files = [parts.get(i, (None, 0))[0] for i in range(len(ranges.highs))]
        self.offsets = np.cumsum([0, *(parts.get(i, (None, 0))[1] for i in range(len(ranges.highs)))])

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def find(self, highs: np.ndarray, lows: np.ndarray, *names: str) -> tuple[np.ndarray, ...]:
        """Each key's place in the whole table, or -1, and its numbers of these names, or 0."""
        places, found = np.full(len(highs), -1, np.int64), [np.zeros(len(highs)) for _ in names]
        owner, keys = self.ranges.place(highs, lows)
        for i, mine in by_part(owner):
            if self.files[i] is not None:
                part = _open(self.files[i])
                if "starts" in part:
                    at = find_in_lists(part, highs[mine] - self.ranges.highs[i], lows[mine])
                else:
                    distinct, back = np.unique(keys[mine], return_inverse=True)
                    at = find(part, distinct)[back]
                mine, at = mine[at >= 0], at[at >= 0]
                places[mine] = at + self.offsets[i]
                for name, numbers in zip(names, found, strict=True):
                    numbers[mine] = _read(part, name, at)
        return places, *found

    def at(self, places: np.ndarray, name: str) -> np.ndarray:
        """The numbers of this name at places of the whole table."""
        found = np.zeros(len(places))
        owner = np.searchsorted(self.offsets, places, "right") - 1
        for i, mine in by_part(owner):
            found[mine] = _read(_open(self.files[i]), name, places[mine] - self.offsets[i])
        return found

    def smaller(self, highs: np.ndarray) -> np.ndarray:
        """How many entries of the whole table, one of lists, have a smaller high."""
        owner, _ = self.ranges.place(highs, np.zeros_like(highs))
        counts = self.offsets[owner].copy()
        for i, mine in by_part(owner):
            if self.files[i] is not None:
                starts = _open(self.files[i])["starts"]
                counts[mine] += starts[np.minimum(highs[mine] - self.ranges.highs[i], len(starts) - 1)]
        return counts

    def lengths(self, highs: np.ndarray) -> np.ndarray:
        """How many entries each high has in the whole table, one of lists."""
        counts = np.zeros(len(highs), np.int64)
        for i, mine in by_part(np.searchsorted(self.ranges.highs, highs, "right") - 1):
            if self.files[i] is not None:
                starts = _open(self.files[i])["starts"]
                at = highs[mine] - self.ranges.highs[i]
                counts[mine] = starts[np.minimum(at + 1, len(starts) - 1)] - starts[np.minimum(at, len(starts) - 1)]
        # A high that is cut has entries in several parts.
        cut = np.flatnonzero(np.isin(highs, self.ranges.highs[self.ranges.lows > 0]))
        counts[cut] = self.smaller(highs[cut] + 1) - self.smaller(highs[cut])
        return counts


def _read(part: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    """Numbers stored as they are, or as places in a table of the different ones."""
    numbers = part[name][at]
    return part[f"{name}_levels"][numbers] if f"{name}_levels" in part else numbers


def quantised(numbers: np.ndarray, most: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Positive numbers as places in a table of at most ``most``; if more differ, evenly by their logarithm."""
    levels, places = np.unique(numbers, return_inverse=True)
    if len(levels) > most:
        logs = np.log(levels)
        step = (logs[-1] - logs[0]) / (most - 1)
        places = np.round((logs - logs[0]) / step).astype(np.int64)[places]
        levels = np.exp(logs[0] + step * np.arange(most))
    return places.astype(np.min_scalar_type(len(levels) - 1)), levels


def write_table(rows: DataFrame, ranges: Ranges, name: str,
                arrays: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]],
                summary: Callable[[np.ndarray], bytes], lists: bool = False) -> tuple[Table, dict[int, bytes]]:
    """Write (part, keys, times) rows, packed and keys ascending in each, as a table.

    With ``lists``, for highs of which nearly all occur, each high points at its lows.
    Equal keys of a part add up their times.  ``arrays`` makes the numbers to store
    from the highs of the keys and their times; ``summary`` of the times comes back
    for each part.
    """
    folder = new_run_dir(rows.sparkSession, name)

    def write(frame: pd.DataFrame) -> pd.DataFrame:
        number = int(frame.part.iloc[0])
        keys = np.concatenate([np.cumsum(unpack(x)) for x in frame["keys"]])
        order = np.argsort(keys, kind="stable")  # quick on runs that are in order
        keys, times = keys[order], np.concatenate([unpack(x) for x in frame.times])[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[first], np.add.reduceat(times, first)
        if lists:
            part = encode_lists(*np.divmod(keys, ranges.span))
        else:
            part = encode(keys, np.zeros(len(keys), np.int64))
            del part["values"]
        part |= arrays(ranges.highs[number] + keys // ranges.span, times)
        # A name of its own for each attempt: a repeated task never touches another's file.
        _save(uri := f"{folder}/{uuid.uuid4().hex}", part)
        return pd.DataFrame({"part": [number], "file": [uri], "entries": [len(keys)], "summary": [summary(times)]})

    found = rows.groupBy("part").applyInPandas(write, "part int, file string, entries long, summary binary").collect()
    return Table(ranges, {r.part: (r.file, r.entries) for r in found}), {r.part: bytes(r.summary) for r in found}
