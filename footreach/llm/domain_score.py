"""Score documents by how much more they resemble a target collection than the corpus as a whole.

Two bigram models with one vocabulary and the same smoothing are counted from the text: one over target
documents, one over all documents. A document's score is the mean over its words of the loss under the
target model less that under the background model; lower is closer to the target (Moore and Lewis,
*Intelligent Selection of Language Model Training Data*, 2010).

Counts cover every document and every word and bigram, and no task or driver holds them all. The corpus is
cut into blocks of documents. Each block counts its own distinct entries and sends them, in order, to shards
of the hash range; a shard adds up what all blocks sent and answers each with the sums in the same order. So
entries travel once, as sorted numbers that pack well, and answers need no keys. Texts travel compressed, a
block at a time; which of them are target documents is found from their ids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.llm.words import slices, word_hashes, word_table
from footreach.session import cut_lineage

#: What the two lowest bits of an entry say: a pair of words, a word, or a word at the end of a text.
PAIR, WORD, END = 0, 1, 2

#: Stands for a text's start before its first word. As an entry it counts the texts that have words.
START = 0

#: Bytes of text in a block; a longer document is a block of its own. Larger blocks suit larger corpora: each
#: sends a message to every shard.
BLOCK_BYTES = 8 << 20

#: Bytes of text for each shard, whose distinct entries one task adds up.
SHARD_BYTES = 4 << 20

TEXTS = "block bigint, data binary"
MESSAGES = "shard bigint, block bigint, keys binary, target binary, every binary"
ANSWERS = "shard bigint, block bigint, target binary, every binary, totals array<bigint>"


class Block:
    """The entries of some documents: ``keys`` has the words, then the same words as ends, ``START``, and every pair.

    ``n`` is the number of words of each text and ``codes`` says which word stands at each place. A word may be listed twice.
    """

    def __init__(self, runs: Iterator[pa.Array]):
        sizes, codes, words, pairs, known = [], [], [], [], 0
        for run in runs:
            offsets, places, distinct = word_table(run.fill_null(""))
            hashes = word_hashes(distinct)
            each = hashes[places]
            before = np.concatenate([np.zeros(1, np.uint64), each[:-1]])[: len(each)]
            before[offsets[:-1][np.diff(offsets) > 0]] = START
            pair = before * np.uint64(0x9E3779B97F4A7C15) + each * np.uint64(0xC2B2AE3D27D4EB4F)
            pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            pairs.append((pair ^ (pair >> np.uint64(29))) & ~np.uint64(3))
            sizes.append(np.diff(offsets))
            codes.append(places.astype(np.int64) + known)
            words.append(hashes & ~np.uint64(3))
            known += len(hashes)
        self.n, self.codes, self.n_words = np.concatenate(sizes), np.concatenate(codes), known
        self.offsets = np.concatenate([[0], np.cumsum(self.n)])
        self.keys = np.concatenate([*(w | np.uint64(WORD) for w in words), *(w | np.uint64(END) for w in words), np.full(1, START, np.uint64), *pairs])

    def counts(self, wanted: np.ndarray) -> np.ndarray:
        """How often each entry occurs in the ``wanted`` documents."""
        each, some = np.repeat(wanted, self.n), self.n > 0
        last = self.codes[self.offsets[1:][some] - 1][wanted[some]]
        alone = [np.bincount(c, minlength=self.n_words) for c in (self.codes[each], last)]
        return np.concatenate([*alone, [(wanted & some).sum()], each]).astype(np.int64)

    def by_place(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From a value for each of ``keys``, those of the word, of the word as an end and of the pair at every place."""
        return numbers[self.codes], numbers[self.codes + self.n_words], numbers[2 * self.n_words + 1 :]


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where in it each distinct key starts."""
    order = np.argsort(keys)
    placed = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], placed[1:] != placed[:-1]])[: len(placed)])


def _group_numbers(order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every key, which of the sorted distinct ones it is."""
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    return numbers


def _packed(values: np.ndarray) -> bytes:
    """Integers byte by byte, lowest bytes first, so that their many equal bytes compress well; their number comes first."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _travelling(blocks: DataFrame, *columns: str) -> DataFrame:
    """Some columns of the documents, compressed: a row holds documents of one block that lie side by side."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for batch in batches:
            ids, documents = batch.column(0).to_numpy(), batch.select(list(columns))
            edges = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]])) if len(ids) else []
            for start, stop in zip(edges[:-1], edges[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, documents.schema, options=options) as stream:
                    stream.write_batch(documents.slice(start, stop - start))
                yield pa.RecordBatch.from_arrays([pa.array([ids[start]]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "data"])

    return blocks.select("block", *columns).mapInArrow(pack, TEXTS)


def _arrived(texts: pa.Table) -> pa.Table:
    """The documents of a block, from what ``_travelling`` made of them."""
    return pa.concat_tables(pa.ipc.open_stream(data.as_buffer()).read_all() for data in texts["data"])


def _count(blocks: DataFrame, targets: DataFrame, shard_bits: int) -> DataFrame:
    """Messages with the counts of each block's distinct entries, one for each shard that has some of them.

    ``targets`` has the ``block`` and ``place`` of every target document.
    """

    def count(key: tuple[pa.Scalar, ...], texts: pa.Table, targets: pa.Table) -> pa.Table:
        documents = _arrived(texts)
        block = Block(run for chunk in documents["text"].chunks for run in slices(chunk))
        order, first = _grouped(block.keys)
        wanted = np.isin(documents["place"].to_numpy(), targets["place"].to_numpy())
        target, every = (np.add.reduceat(block.counts(w)[order], first) for w in (wanted, np.ones_like(wanted)))
        keys = block.keys[order[first]]
        shard = (keys >> np.uint64(64 - shard_bits)).astype(np.int64)
        edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]]))
        runs = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        columns = [
            pa.array(shard[edges[:-1]]),
            pa.array([key[0].as_py()] * len(runs), pa.int64()),
            pa.array([_packed(np.diff(keys[r], prepend=np.uint64(0))) for r in runs], pa.binary()),
            *(pa.array([_packed(c[r]) for r in runs], pa.binary()) for c in (target, every)),
        ]
        return pa.table(columns, names=["shard", "block", "keys", "target", "every"])

    return _travelling(blocks, "place", "text").groupBy("block").cogroup(targets.groupBy("block")).applyInArrow(count, MESSAGES)


def _add_up(messages: pa.Table) -> pa.Table:
    """Answer a shard's messages: for each block, the sums over all blocks of the entries that it sent, in their order.

    One answer also has the shard's part of what the models need as a whole: texts and words of the target and of
    all documents, and the number of distinct words.
    """
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in messages["keys"].to_pylist()]
    sizes = [len(k) for k in keys]
    keys = np.concatenate(keys)
    order, first = _grouped(keys)
    sums = [np.add.reduceat(np.concatenate([_unpacked(v) for v in messages[c].to_pylist()])[order], first) for c in ("target", "every")]
    numbers = np.split(_group_numbers(order, first), np.cumsum(sizes)[:-1])
    distinct = keys[order[first]]
    words = distinct & np.uint64(3) == WORD
    totals = [int(s[which].sum()) for which in (distinct == START, words) for s in sums] + [int(words.sum())]
    columns = [
        messages["shard"],
        messages["block"],
        *(pa.array([_packed(s[n]) for n in numbers], pa.binary()) for s in sums),
        pa.array([totals] + [None] * (len(numbers) - 1), pa.list_(pa.int64())),
    ]
    return pa.table(columns, names=["shard", "block", "target", "every", "totals"])


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """The documents in a table, with the ``block`` of each, its ``place`` there and its ``size`` in bytes."""

    @F.arrow_udf("bigint")
    def end(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        before = 0
        for sizes in batches:
            ends = before + np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
            before = ends[-1] if len(ends) else before
            yield pa.array(ends, pa.int64())

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    placed = docs.withColumn("size", size).withColumn("place", end("size"))
    block = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.floor(F.col("place") / block_bytes)
    return cut_lineage(placed.withColumn("block", block))


def score_documents(
    docs: DataFrame, targets: DataFrame | None = None, pull: float = 50.0, block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and their difference ``score``, per word.

    ``docs`` has ``doc_id`` and ``text``. Target documents are those whose ``doc_id`` is in ``targets`` or, without
    it, those with a true ``is_target``. Bigrams are smoothed towards word frequencies with the weight of ``pull``
    words. A text without words, or null, has null losses and a null score. Repeated rows count and score alike.
    The sizes of blocks and shards change no score.
    """
    blocks = _blocks(docs.select("doc_id", "text", *(["is_target"] if targets is None else [])), block_bytes)
    wanted = blocks.where("is_target") if targets is None else blocks.join(targets.select("doc_id"), "doc_id", "left_semi")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    answers = cut_lineage(_count(blocks, wanted.select("block", "place"), max(1, (size // shard_bytes).bit_length())).groupBy("shard").applyInArrow(_add_up, ANSWERS))
    sums = answers.where("totals is not null").agg(*(F.sum(F.col("totals")[i]) for i in range(5))).first()
    n_texts, n_words, vocabulary = np.array([sums[0] or 0, sums[1] or 0]), np.array([sums[2] or 0, sums[3] or 0]), sums[4] or 0

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        documents = _arrived(texts)
        block = Block(run for chunk in documents["text"].chunks for run in slices(chunk))
        numbers = _group_numbers(*_grouped(block.keys))
        answers = answers.sort_by("shard")
        counts = np.stack([np.concatenate([_unpacked(v) for v in answers[c].to_pylist()]) for c in ("target", "every")], axis=1).astype(np.float64)
        seen, ends, pair = (counts[k] for k in block.by_place(numbers))
        n, offsets = block.n, block.offsets
        first = offsets[:-1][n > 0]
        alone = (seen + 1.0) / (n_words + vocabulary + 2)
        # What follows the word before: a word, or the text's end, whose share goes to the smoothing.
        spare, total = (np.concatenate([x[:1], x[:-1]]) for x in (ends + pull, seen + pull))
        spare[first], total[first] = pull, n_texts + pull
        each = -np.log((pair + spare * alone) / total)
        sums = np.concatenate([np.zeros((1, 2)), np.cumsum(each, axis=0)])
        means = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(n, 1)[:, None]
        losses = [pa.array(means[:, j], mask=n == 0) for j in (0, 1)]
        return pa.table([documents["doc_id"], pa.array(n), *losses], names=["doc_id", "n_words", "target_loss", "background_loss"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, target_loss double, background_loss double"
    texts = _travelling(blocks, "doc_id", "text").groupBy("block")
    made = texts.cogroup(answers.select("block", "shard", "target", "every").groupBy("block")).applyInArrow(scored, schema)
    return made.withColumn("score", F.col("target_loss") - F.col("background_loss"))
