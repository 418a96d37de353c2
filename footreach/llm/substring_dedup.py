"""Remove passages that an earlier document already has.

A passage is repeated when a window of 50 consecutive words also occurs in a document with a smaller id.
Any such window holds a whole block of 25 words from the earlier document's fixed blocks, which start at
its words 0, 25, 50 and so on. So the search has two steps:

1. Anchors: every rolling window of 25 words probes the index of fixed blocks.
2. Extension: the 50-word windows around each hit are compared between documents. Neighbouring windows
   that are repeated join up to maximal repeats, whose words are removed.

Hashes travel between tasks in packed arrays, dealt out by hash. Each task first settles repeats among its
own documents and sends one entry for each distinct hash, so a passage that a third of all documents share
sends one entry for each task and not for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.llm.words import list_array, rolling_hashes, slices, split_words, window_starts, word_hashes
from footreach.session import cut_lineage

#: Words that a task compares before it sends their hashes on; bounds its memory.
HELD_WORDS = 1_000_000

#: Found runs are broadcast to the documents up to this size; beyond it, both sides are shuffled by document.
BROADCAST_BYTES = 64 << 20

PACKED = "shard int, keys binary, marks binary, docs binary, counts binary, places binary"
RUNS = "doc_id bigint, first bigint, last bigint"


class Held:
    """Documents of one task: their ids and the hashes of their words, and runs found before, if any."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array | None]]):
        self.ids = np.concatenate([p[0] for p in parts])
        sizes = np.concatenate([np.diff(p[1]) for p in parts])
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.words = np.concatenate([p[2] for p in parts])
        self.runs = pa.concat_arrays([p[3] for p in parts]) if parts[0][3] is not None else None
        self.doc = np.repeat(np.arange(len(self.ids)), sizes)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[Held]:
    parts, size = [], 0
    for batch in batches:
        start = 0
        for texts in slices(batch.column(1)):
            offsets, words = split_words(texts)
            runs = batch.column(2).slice(start, len(texts)) if batch.num_columns > 2 else None
            parts.append((batch.column(0).slice(start, len(texts)).to_numpy(), offsets, word_hashes(words), runs))
            start, size = start + len(texts), size + len(words)
            if size >= HELD_WORDS:
                yield Held(parts)
                parts, size = [], 0
    if parts:
        yield Held(parts)


def _planes(values: np.ndarray) -> bytes:
    """Small integers byte by byte, lowest bytes first, so that their many zeros compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _pack(shard: np.ndarray, keys: np.ndarray, marks: np.ndarray, held: Held, at: np.ndarray) -> pa.RecordBatch:
    """One row for each shard, with its entries in the order of the documents."""
    order = np.lexsort((at, shard))
    shard, keys, marks, at = shard[order], keys[order], marks[order], at[order]
    doc = held.doc[at]
    place = at - held.offsets[doc]
    edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(shard) else np.zeros(1, int)
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        first = np.flatnonzero(np.concatenate([[True], doc[a + 1 : b] != doc[a : b - 1]]))
        ids = held.ids[doc[a + first]]
        counts = np.diff(np.append(first, b - a))
        rows.append((int(shard[a]), keys[a:b].tobytes(), np.packbits(marks[a:b]).tobytes(), ids.tobytes(), _planes(counts), _planes(place[a:b])))
    kinds = [pa.int32()] + [pa.binary()] * 5
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["shard", "keys", "marks", "docs", "counts", "places"])


def _unpack(batches: Iterator[pa.RecordBatch], key: type) -> tuple[np.ndarray, ...] | None:
    """Entries of one task: group numbers of equal (shard, key), marks, document ids and places, by group."""
    shards, keys, marks, docs, places = [], [], [], [], []
    for batch in batches:
        for r in batch.to_pylist():
            keys.append(np.frombuffer(r["keys"], key))
            shards.append(np.full(len(keys[-1]), r["shard"], np.int32))
            marks.append(np.unpackbits(np.frombuffer(r["marks"], np.uint8), count=len(keys[-1])).astype(bool))
            docs.append(np.repeat(np.frombuffer(r["docs"], np.int64), _from_planes(r["counts"])))
            places.append(_from_planes(r["places"]).astype(np.int32))
    if not keys:
        return None
    shard, key = np.concatenate(shards), np.concatenate(keys)
    order = np.lexsort((key, shard))
    shard, key = shard[order], key[order]
    group = np.cumsum(np.concatenate([[False], (key[1:] != key[:-1]) | (shard[1:] != shard[:-1])]))
    return group, np.concatenate(marks)[order], np.concatenate(docs)[order], np.concatenate(places)[order]


def _runs(docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Join consecutive places of a document to runs, first and last included."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order].astype(np.int64)
    new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1)])[: len(docs)]
    last = np.concatenate([new[1:], [True]])[: len(docs)]
    return pa.RecordBatch.from_arrays([pa.array(docs[new]), pa.array(places[new]), pa.array(places[last])], names=["doc_id", "first", "last"])


def _exchange(rows: DataFrame, prepare: Callable, settle: Callable, key: type, shards: int) -> DataFrame:
    """Runs that tasks settle among their own documents, and those that the exchange of hashes settles.

    ``prepare(held, shards)`` gives the settled entries and what to send; ``settle`` judges the entries
    that meet.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held(batches):
            (mine, sent) = prepare(held, shards)
            own = _runs(held.ids[held.doc[mine]], mine - held.offsets[held.doc[mine]])
            # Runs settled here go along in rows of shard -1.
            columns = [[-1], [own.column(1).to_numpy().tobytes()], [own.column(2).to_numpy().tobytes()], [own.column(0).to_numpy().tobytes()], [b""], [b""]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32()] + [pa.binary()] * 5)], names=["shard", "keys", "marks", "docs", "counts", "places"])
            yield _pack(*sent[:3], held, sent[3])

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def others() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = pc.less(batch.column(0), 0)
                for r in batch.filter(own).to_pylist():
                    done.append(tuple(np.frombuffer(r[c], np.int64) for c in ("docs", "keys", "marks")))
                yield batch.filter(pc.invert(own))

        done: list[tuple[np.ndarray, ...]] = []
        entries = _unpack(others(), key)
        for columns in done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "first", "last"])
        if entries:
            group, marks, docs, places = entries
            found = settle(group, marks, docs)
            yield _runs(docs[found], places[found])

    # Settled runs are spread over the tasks like any shard.
    spot = F.when(F.col("shard") < 0, F.pmod(F.xxhash64("docs"), F.lit(shards))).otherwise(F.col("shard"))
    return rows.mapInArrow(send, PACKED).repartition(spot).mapInArrow(receive, RUNS)


def _first_of_group(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def find_anchors(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """Runs of places where a document's rolling half windows meet a fixed block of another."""
    block = window // 2

    def prepare(held: Held, shards: int):
        hashes = rolling_hashes(held.words, block)
        long = np.diff(held.offsets)[held.doc[: len(hashes)]] >= window
        at = np.flatnonzero(window_starts(held.offsets, block)[: len(hashes)] & long)
        order = np.argsort(hashes[at], kind="stable")
        at, hashes = at[order], hashes[at[order]]
        first = _first_of_group(hashes)
        sizes = np.diff(np.append(first, len(at)))
        fixed = (at - held.offsets[held.doc[at]]) % block == 0
        marks = np.logical_or.reduceat(fixed, first) if len(first) else fixed
        # What repeats within this task needs no answer: whether it is extended is settled later.
        mine = at[np.repeat(sizes > 1, sizes)]
        shard = ((hashes[first] >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
        return mine, (shard, hashes[first].astype(np.uint32), marks, at[first])

    def settle(group: np.ndarray, marks: np.ndarray, docs: np.ndarray) -> np.ndarray:
        first = _first_of_group(group)
        several = np.diff(np.append(first, len(group))) > 1
        return (several & np.logical_or.reduceat(marks, first))[group]

    return _exchange(docs, prepare, settle, np.uint32, shards)


def find_repeats(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """Runs of places where a window starts that a document with a smaller id has too.

    ``docs`` has ``doc_id``, ``text`` and the document's anchors, an array of (first, last).
    """
    block = window // 2

    def prepare(held: Held, shards: int):
        half = rolling_hashes(held.words, block)
        runs = held.runs.flatten()
        lists = held.runs.offsets.to_numpy()
        owner = np.repeat(np.arange(len(held.ids)), np.diff(lists))
        start, end = held.offsets[owner], held.offsets[owner + 1]
        first = np.maximum(start, start + runs.field(0).to_numpy() - (window - block))
        last = np.minimum(end - window, start + runs.field(1).to_numpy())
        near = np.zeros(len(held.words) + 1, np.int32)
        fits = last >= first
        np.add.at(near, first[fits], 1)
        np.add.at(near, last[fits] + 1, -1)
        at = np.flatnonzero(np.cumsum(near)[:-1] > 0)
        a, b = half[at], half[at + window - block]
        keys = a * np.uint64(0x9FB21C651E98DF25) ^ (b >> np.uint64(31) | b << np.uint64(33))
        shard = ((a ^ b * np.uint64(3)) >> np.uint64(17)) % np.uint64(shards)
        ids = held.ids[held.doc[at]]
        order = np.lexsort((ids, shard, keys))
        at, keys, shard, ids = at[order], keys[order], shard[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (shard[1:] != shard[:-1])])[: len(at)])
        lowest = np.repeat(ids[first], np.diff(np.append(first, len(at))))
        own = ids == lowest
        return at[~own], (shard[own].astype(np.int32), keys[own], np.zeros(own.sum(), bool), at[own])

    def settle(group: np.ndarray, marks: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return docs > np.minimum.reduceat(docs, _first_of_group(group))[group]

    return _exchange(docs, prepare, settle, np.uint64, shards)


def _merged(slack: int):
    """A column function that joins runs of a document which overlap or have at most ``slack`` places between them."""

    @F.arrow_udf("array<struct<first:bigint,last:bigint>>")
    def merge(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        first, last = (flat.field(k).to_numpy() for k in (0, 1))
        order = np.lexsort((first, doc))
        doc, first, last = doc[order], first[order], last[order]
        reach = np.maximum.accumulate(last + (doc << 32)) - (doc << 32)
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] > reach[:-1] + slack + 1)])[: len(doc)]
        ends = np.concatenate([new[1:], [True]])[: len(doc)]
        runs = pa.StructArray.from_arrays([pa.array(first[new]), pa.array(reach[ends])], ["first", "last"])
        return list_array(np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=len(lists)))]), runs)

    return merge


def _by_document(runs: DataFrame, slack: int = 0) -> DataFrame:
    """All runs of each document in one array, written to a table and broadcast if it is small."""
    gathered = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    table = cut_lineage(gathered.select("doc_id", _merged(slack)("runs").alias("runs")))
    size = table.agg(F.sum(F.size("runs") * 16 + 64)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _without_runs(window: int):
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            start, out = 0, []
            for part in slices(texts):
                offsets, words = split_words(part.fill_null(""))
                mine = runs.slice(start, len(part))
                start += len(part)
                lists = mine.fill_null(pa.scalar([], mine.type))
                flat = lists.flatten()
                base = np.repeat(offsets[:-1], np.diff(lists.offsets.to_numpy()))
                covered = np.zeros(len(words) + 1, np.int32)
                np.add.at(covered, base + flat.field(0).to_numpy(), 1)
                np.add.at(covered, base + flat.field(1).to_numpy() + window, -1)
                kept = np.cumsum(covered)[:-1] == 0
                before = np.concatenate([[0], np.cumsum(kept)])[offsets]
                n = np.diff(offsets)
                joined = pc.binary_join(list_array(before, words.filter(pa.array(kept))), " ")
                out.append(pa.StructArray.from_arrays([pa.array(n), pa.array(n - np.diff(before)), joined], ["n_words", "n_removed", "kept"]))
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return cut


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every document, joined by single spaces.

    Each word is removed that lies in a run of ``window`` words (an even number) which also starts in a
    document with a smaller ``doc_id``. Repeats are judged on the whole input, not on what is left of it.
    A null text has no words. A row with a null ``doc_id`` stays whole and removes nothing; rows that
    repeat an id don't remove each other's words.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    usable = texts.where("doc_id is not null and text is not null")
    anchors = _by_document(find_anchors(usable, window, shards), window // 2)
    repeats = _by_document(find_repeats(usable.join(anchors, "doc_id"), window, shards))
    made = texts.join(repeats, "doc_id", "left").select("doc_id", _without_runs(window)("text", "runs").alias("r"))
    return made.select("doc_id", "r.*")
