"""Encoding each distinct word once, and giving memory back after tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa


def give_back_memory() -> None:
    """Return freed memory to the system; Arrow and the C library keep it for the process otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU library
    if trim:
        trim(0)


def for_a_task(function: Callable[[pa.Array], pa.Array], at_end: Callable[[], None] = lambda: None) -> Callable:
    """A function for Arrow UDFs that applies ``function`` to each batch and cleans up after the task.

    Python workers outlive their tasks, and the memory that one holds is missing to later stages.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for batch in batches:
                yield function(batch)
        finally:
            at_end()
            give_back_memory()

    return apply


def for_a_map(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The same for functions of ``mapInArrow``, which also clean up after each batch that they return."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in function(batches):
                yield batch
                del batch
                give_back_memory()
        finally:
            give_back_memory()

    return apply


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordPool:
    """Ids of the words seen so far; forgets them all once there are more than ``limit``."""

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 600_000):
        """``encode_new`` gives the ids of new words end to end, and how many each word has."""
        self.encode_new, self.limit = encode_new, limit
        self.clear()

    def clear(self) -> None:
        self.known = _Numbers()
        self.ids, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def lists(self, texts: list[list[str]]) -> pa.Array:
        """The ids of each text, given as its words."""
        if len(self.known) > self.limit:
            self.clear()
        before, n = len(self.known), sum(map(len, texts))
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, n)
        if len(self.known) > before:
            new = list(islice(reversed(self.known), len(self.known) - before))[::-1]
            ids, sizes = self.encode_new(new)
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        starts = np.append(0, np.cumsum(self.sizes))
        ends = np.append(0, np.cumsum(self.sizes[word]))
        place = np.arange(ends[-1]) + np.repeat(starts[word] - ends[:-1], self.sizes[word])
        texts_end = ends[np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)]
        return pa.ListArray.from_arrays(texts_end.astype(np.int32), pa.array(self.ids[place].astype(np.int32)))
