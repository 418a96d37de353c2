"""Column-wise text helpers that run inside Spark tasks on Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut an array into runs of rows of about ``limit`` bytes, so that derived arrays stay small.

    A row is never split; one longer than the limit makes a run of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def by_slice(batches: Iterator[pa.Array], work: Callable[[pa.Array], pa.Array], empty: pa.DataType) -> Iterator[pa.Array]:
    """Apply ``work`` to each batch slice by slice; null texts count as empty ones."""
    for batch in batches:
        parts = [work(part.fill_null("")) for part in slices(batch)]
        yield pa.concat_arrays(parts) if parts else pa.array([], empty)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``offsets`` and ``words``: text i has the words ``offsets[i]:offsets[i + 1]``. No text may be null."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))]).astype(np.int64)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return before[bounds - bounds[0]], words.filter(real)


def word_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Like ``split_words``, with each word as its code into the array of distinct words, which comes last."""
    offsets, words = split_words(texts)
    coded = words.dictionary_encode()
    return offsets, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, one run after the other."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts.astype(np.int64) - first, lengths)


def list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


#: An odd number, so that its powers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15

#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes modulo 2^64 of the ranges ``starts[i]:ends[i]`` of ``values``, from running sums."""
    powers = np.full(len(values) + 1, BASE, np.uint64)
    inverses = np.full(len(values) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverses[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverses, out=inverses)
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(values * powers[:-1])])
    return _mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word's bytes, the same in every task."""
    edges = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, words.offset * 4).astype(np.int64)
    if not len(words):
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[edges[0] : edges[-1]]
    return _range_hashes(BYTE_VALUES[data], edges[:-1] - edges[0], edges[1:] - edges[0])


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` word hashes; the last ``width - 1`` positions have none."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    return _range_hashes(hashes, starts, starts + width)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """For every word, whether a run of ``width`` words starts there within one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(len(ends)) + width <= ends
