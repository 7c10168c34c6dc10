"""Words and hashed word n-grams of a text, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def words(text: str | None) -> list[bytes]:
    """The words of a text: A-Z in lower case, cut at ASCII white space; none for NULL."""
    return (text or "").encode().lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    """One unsigned 64-bit hash for each word, in order."""
    found = words(text)
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring hashes."""
    n = len(hashes) - width + 1
    out = hashes[:n] * _ODD
    for i in range(1, width):
        out = (out ^ (out >> _SHIFT)) * _ODD + hashes[i:n + i]
    out = (out ^ (out >> _SHIFT)) * _ODD
    return out ^ (out >> _SHIFT)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The set of a text's word n-grams as sorted signed 64-bit hashes.

    A text with fewer words than ``width`` is one n-gram; a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return np.empty(0, np.int64)
    return np.unique(chain(hashes, min(width, len(hashes))).view(np.int64))


def returning_memory(run: Callable) -> Callable:
    """A function on batches that gives the memory of all batches back when it ends.

    Python workers stay for later tasks, and would otherwise keep it from the rest of the executor.
    """
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
    return wrapped
