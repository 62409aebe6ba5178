"""Words of texts as 64-bit codes, and phrases of words as codes made from these."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from tripmart.llm.decontamination import mixed
from tripmart.llm.utf8 import text_bytes

BYTES_AT_ONCE = 1 << 20
# Texts whose words are counted together before they are sent on.
BYTES_PER_BATCH = 6 << 20
RADIX = 0x9E3779B97F4A7C55


def byte_table(separators: bytes) -> np.ndarray:
    """A number for each byte of a word, ASCII letters in lower case; 0 for separators."""
    numbers = np.arange(1, 257, dtype=np.uint64)
    numbers[65:91] = numbers[97:123]
    numbers[list(separators)] = 0
    return numbers


@cache
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix, and of its inverse."""
    bases = np.repeat(np.array([[RADIX], [pow(RADIX, -1, 1 << 64)]], np.uint64), length + 1, axis=1)
    bases[:, 0] = 1
    return tuple(np.cumprod(bases, axis=1))


def slices(starts: np.ndarray, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold up to ``size`` bytes together, or one longer text."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last
        first = last


def bounded(batches: Iterator[pa.RecordBatch], size: int = BYTES_PER_BATCH) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold a bounded number of bytes."""
    for batch in batches:
        for first, last in slices(text_bytes(batch["text"])[1], size):
            yield batch.slice(first, last - first)


def words_of(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of every word, and where it begins and ends. ``starts`` says where each text starts, and where the last one ends."""
    found = [_words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], table, starts[a]) for a, b in slices(starts)]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _words(data: np.ndarray, starts: np.ndarray, table: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    values = table[data]
    inside = values > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    begin = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    # Sizes are rounded up, so that few tables of powers are made.
    up, down = powers(max(BYTES_AT_ONCE, 1 << (len(data) - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(data)])])
    return mixed((sums[end] - sums[begin]) * down[begin]), begin + offset, end + offset


def chained(first: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Codes of phrases, each made from the code of a phrase and of the word that follows it."""
    return mixed(first * np.uint64(0xD6E8FEB86659FD93) + following)


def counted(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, the place of one occurrence of each, and how often each occurs or what its weights add up to."""
    order = np.argsort(codes)
    ordered = codes[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(codes) else np.zeros(0, np.int64)
    if weights is None:
        totals = np.diff(np.append(heads, len(codes)))
    else:
        totals = np.add.reduceat(weights[order], heads) if len(heads) else np.zeros(0, np.int64)
    return ordered[heads], order[heads], totals


def shard_of(codes: np.ndarray, shards: int) -> np.ndarray:
    """Deals codes to shards of equal ranges, so that sorted codes have sorted shards."""
    return ((codes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def dealt(codes: np.ndarray, shards: int) -> tuple[list[int], list[slice]]:
    """The shards that sorted codes fall in, and which codes fall in each."""
    shard = shard_of(codes, shards)
    edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else np.zeros(0, np.int64)
    return shard[edges].astype(np.int64).tolist(), [slice(a, b) for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(shard)])]
