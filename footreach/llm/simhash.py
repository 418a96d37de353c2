"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are searched through the perfect binary Golay code of length 23. Any 23-bit word lies within
three bits of exactly one codeword, so a segment decodes to an index. The indices of a segment and of all
its one-bit neighbours are its keys: one or six of them. Two segments that differ in two bits or fewer
have a neighbour in common and therefore share a key.

A fingerprint has three segments. When two fingerprints differ in four bits or fewer, at most one segment
differs in three or more (pigeonhole), so at least two segments each share a key. Fingerprints are
therefore joined on keys of pairs of segments, and every candidate is verified by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.llm.words import by_slice
from footreach.operators.components import component_stars, local_components
from footreach.session import cut_lineage

#: Generator polynomial of the binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011

#: Widths of a fingerprint's segments, from the lowest bit.
SEGMENTS = (22, 21, 21)

#: The largest distance for which two segments are sure to share keys.
MOST_BITS = 4

SEED = 42


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, A-Z in lower case and joined by single spaces.

    A text with fewer words gives the hash of them all, and one without words gives none.
    """
    found = text.lower().split()
    if not found:
        return []
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them. An empty run gives 0."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        first = (np.cumsum(counts) - counts)[full]
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        most = np.add.reduceat(bits, first, axis=0, dtype=np.int32) * 2 > counts[full, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprint(text: Column, words: int = 4) -> Column:
    """The 64-bit SimHash of a text over shingles of ``words`` words, as a bigint with the same bits.

    A null text counts as empty; a text without words has fingerprint 0.
    """

    def of_slice(texts: pa.Array) -> pa.Array:
        made = [np.array(shingle_hashes(t, words), np.uint64) for t in texts.cast(pa.binary()).to_pylist()]
        counts = np.array([len(x) for x in made], np.int64)
        return pa.array(majority(np.concatenate(made), counts).view(np.int64))

    @F.arrow_udf("bigint")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_slice(batches, of_slice, pa.int64())

    return of_texts(text)


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words modulo the generator, in two halves, and the error of each remainder."""
    remainder = np.zeros(23, np.int64)
    for i in range(23):
        value = 1 << i
        for top in range(i, 10, -1):
            if value >> top & 1:
                value ^= GOLAY << (top - 11)
        remainder[i] = value
    halves = np.zeros((2, 1 << 12), np.int64)
    for i in range(23):
        half, bit = divmod(i, 12)
        words = np.arange(1 << 12)
        halves[half][words >> bit & 1 == 1] ^= remainder[i]
    error = np.zeros(1 << 11, np.int64)
    for i in range(23):
        for j in range(i + 1):
            for k in range(j + 1):
                # Equal positions repeat one bit; they cover the errors of one and two bits.
                bits = (1 << i) | (1 << j) | (1 << k)
                value = 0
                for b in {i, j, k}:
                    value ^= int(remainder[b])
                error[value] = bits
    return halves, error


def segment_keys(segments: np.ndarray, width: int, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Golay indices of segments and their one-bit neighbours: a column for each of at most six, and which are new."""
    halves, error = tables
    near = np.concatenate([[0], 1 << np.arange(width)])
    words = segments[:, None] ^ near
    index = (words ^ error[halves[0][words & 4095] ^ halves[1][words >> 12]]) >> 11
    index.sort(axis=1)
    new = np.concatenate([np.ones((len(index), 1), bool), index[:, 1:] != index[:, :-1]], axis=1)
    return index, new


def pair_keys(fingerprints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows (position of the fingerprint, key) for every pair of segments and every pair of their indices."""
    found, shift = [], 0
    for width in SEGMENTS:
        part = (fingerprints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        index, new = segment_keys(part, width, tables)
        row, column = np.nonzero(new)
        counts = new.sum(axis=1)
        found.append((index[row, column], np.cumsum(counts) - counts, counts))
        shift += width
    rows, keys = [], []
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        (left, left_first, left_n), (right, right_first, right_n) = found[i], found[j]
        each = left_n * right_n
        row = np.repeat(np.arange(len(fingerprints)), each)
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        a = left[left_first[row] + within // right_n[row]]
        b = right[right_first[row] + within % right_n[row]]
        rows.append(row)
        keys.append(kind << 24 | a << 12 | b)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = golay_tables()
    for batch in batches:
        for start in range(0, len(batch), 4096):
            values = batch.column(0).slice(start, 4096).to_numpy()
            row, key = pair_keys(values.view(np.uint64), tables)
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(values[row])], names=["key", "fingerprint"])


def links_in_bucket(values: np.ndarray, bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all values within ``bits`` of each other, directly or by way of others.

    Each value is compared with those that nothing has reached yet, so a tight group of n values takes
    about n comparisons and no group gives more than n - 1 links.
    """
    left, right = [], []
    while len(values) > 1:
        frontier, values = [values[0]], values[1:]
        while frontier and len(values):
            value = frontier.pop()
            near = np.bitwise_count(values ^ value) <= bits
            if near.any():
                found = values[near]
                left.append(np.full(len(found), value))
                right.append(found)
                frontier.extend(found)
                values = values[~near]
    return left, right


def links_by_key(keys: np.ndarray, values: np.ndarray, bits: int, small: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Links between values that share a key and differ in at most ``bits`` bits, enough to connect them."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    rest = np.repeat(np.where(sizes <= small, first + sizes, 0), sizes)
    for apart in range(1, int(min(small, sizes.max(initial=0)))):
        at = np.flatnonzero(np.arange(len(keys)) + apart < rest)
        at = at[np.bitwise_count(values[at] ^ values[at + apart]) <= bits]
        left.append(values[at])
        right.append(values[at + apart])
    for start, size in zip(first[sizes > small], sizes[sizes > small]):
        a, b = links_in_bucket(values[start : start + size], bits)
        left += a
        right += b
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(fingerprints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``bits`` of each other.

    ``fingerprints`` has the one column ``fingerprint`` without repeated rows. Pairs are not listed in
    full: every task returns at most one link for each fingerprint that it has seen.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must lie between 0 and {MOST_BITS}")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches]
        if parts:
            keys, values = (np.concatenate(x) for x in zip(*parts))
            a, b = links_by_key(keys, values, bits)
            nodes, low = local_components(a.view(np.int64), b.view(np.int64))
            apart = nodes != low
            yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(low[apart])], names=["a", "b"])

    return fingerprints.mapInArrow(_keyed, "key int, fingerprint bigint").repartition("key").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Texts that are null, empty or blank have fingerprint 0 and
    are linked like any other. Rows with a null ``doc_id`` take part; a group of only such rows has a
    null ``component_id``. Repeated rows are returned as often as they occur.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    first = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    stars = component_stars(fingerprint_links(first.select("fingerprint"), bits))
    grouped = first.join(stars.select(F.col("a").alias("fingerprint"), "b"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("b", "fingerprint").alias("root")
    )
    grouped = cut_lineage(grouped)
    lowest = cut_lineage(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")))
    component = cut_lineage(grouped.join(lowest, "root").select("fingerprint", "component_id"))
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates, with all its columns.

    Rows with a null ``doc_id`` are kept: nothing tells them apart.
    """
    dropped = near_duplicates(docs, words, bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(cut_lineage(dropped), "doc_id", "left_anti")
