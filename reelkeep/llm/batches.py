"""Helpers for tasks that process Arrow text batches with bounded memory."""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Built = TypeVar("Built")

_CHUNK_CHARACTERS = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the texts in a batch, converting nulls to empty strings."""
    return (value.as_py() or "" for value in texts)


def chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of whole texts, sized so their arrays fit in the CPU cache."""
    chunk, size = [], 0
    for text in iter_texts(texts):
        chunk.append(text)
        size += len(text) + 1
        if size >= _CHUNK_CHARACTERS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class CodePointBatch:
    """A batch of texts concatenated into a single array of code points.

    ``bounds`` holds each text's start offset, followed by the final end offset. ``at_bound`` is a
    boolean mask of those offsets and is one element longer than ``codes``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.text = "".join(texts)
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.at_bound = np.zeros(len(self.codes) + 1, bool)
        self.at_bound[self.bounds] = True

    def runs(
        self, mask: np.ndarray, alone: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the character runs selected by ``mask``.

        Characters flagged in ``alone`` are never merged with adjacent characters.
        """
        breaks = ~mask if alone is None else ~mask | alone
        is_boundary = self.at_bound.copy()
        is_boundary[1:] |= breaks
        is_boundary[:-1] |= breaks
        return (
            np.flatnonzero(mask & is_boundary[:-1]),
            np.flatnonzero(mask & is_boundary[1:]) + 1,
        )


class CharacterLookupTable:
    """Applies a per-character function to code point arrays, caching each character's result."""

    def __init__(self, char_fn: Callable[[str], int]) -> None:
        self._describe = char_fn
        self._values = np.full(sys.maxunicode + 1, -1, np.int32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]).tolist():
            self._values[code_point] = self._describe(chr(code_point))
        return self._values.take(code_points)


class SpanHasher:
    """Computes the 64-bit polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), _HASH_MULTIPLIER, np.uint64).cumprod()
        self._inverses = np.full(
            len(values), _HASH_MULTIPLIER_INVERSE, np.uint64
        ).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values.astype(np.uint64) + np.uint64(1)) * powers, out=self._sums[1:]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return (raw_hashes ^ (raw_hashes >> np.uint64(29))) * np.uint64(
            _HASH_MULTIPLIER
        )


class BoundedCache(dict):
    """Computes values on a cache miss, evicting all entries when ``capacity`` would be exceeded.

    Keys longer than ``max_key_length`` are not cached, so memory usage is also bounded.
    """

    def __init__(
        self, compute: Callable[[Any], Any], capacity: int, max_key_length: int = 48
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = max_key_length

    def __missing__(self, key: Any) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter for ``factory(*args)``.

    Each Python worker builds the object once and stores it on the broadcast value, so its caches
    stay warm across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_instance() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_instance
