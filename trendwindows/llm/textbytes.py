"""Texts as arrays of UTF-8 bytes.

The text operators work on the byte buffers that Arrow hands to a task, many
documents at a time, so counting words or hashing them costs a few passes of
array arithmetic instead of a Python object for each word.  Slices hold about
``SLICE_BYTES`` of text, whatever the batch size; one longer document makes a
slice of its own.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

SLICE_BYTES = 1 << 19

_U = np.uint64
_MIX_A, _MIX_B = _U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F)
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Texts(NamedTuple):
    """A slice of documents: rows ``first`` and following of the batch."""

    first: int
    data: np.ndarray  # uint8, the texts one after another
    offsets: np.ndarray  # int64, one more than there are documents


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray  # index of the document in the slice
    hash: np.ndarray  # uint64


_held: dict[int | None, dict[tuple, object]] = {}


def _held_by_stage() -> dict[tuple, object]:
    """What this process holds for the Spark stage of its task; what it held for others is dropped."""
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage not in _held:
        _held.clear()
    return _held.setdefault(stage, {})


def held_for_stage(build: Callable) -> Callable:
    """``build`` with its results shared by all tasks of a stage that run in one process.

    For models and tables that are large or slow to read.
    """

    @wraps(build)
    def get(*args, **options):
        held, key = _held_by_stage(), (build, args, tuple(options.items()))
        if key not in held:
            held[key] = build(*args, **options)
        return held[key]

    return get


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it


def release_memory() -> None:
    """Give back what earlier stages held, and what allocators keep of freed buffers and arrays.

    Spark keeps Python processes between steps, several for each core, and the next step needs
    the memory.
    """
    _held_by_stage()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The documents of a string column in slices; null is an empty text."""
    release_memory()  # of the batches before
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        hi = min(hi, n)
        yield Texts(lo, raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi
    del column, data, raw
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> _U(32))
    x *= _MIX_A
    x ^= x >> _U(29)
    x *= _MIX_B
    x ^= x >> _U(32)
    return x


def combine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hash of the pair (x, y), in that order."""
    z = x ^ (x >> _U(31))
    z *= _MIX_A
    z += y
    z ^= z >> _U(29)
    z *= _MIX_B
    return z


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept between slices."""
    powers = _held_by_stage().setdefault(("powers",), {})
    if len(powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            powers[name] = np.multiply.accumulate(steps)
    return powers["up"], powers["down"]


class SpanHasher:
    """Hashes of any byte ranges of a slice, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + _U(1)) * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(raw + (end - start).astype(np.uint64) * _MIX_B)


def words_of(texts: Texts, lower: bool = False, hasher: SpanHasher | None = None) -> Words:
    """Every word of a slice; ``lower`` folds A-Z to a-z first."""
    data = LOWER[texts.data] if lower else texts.data
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    doc = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(start, end, doc, (hasher or SpanHasher(data))(start, end))


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each document of a slice."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the values that occur more than once."""
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.r_[True, twice[1:] != twice[:-1]]]
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
