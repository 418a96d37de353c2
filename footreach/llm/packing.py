"""Pack tokenised documents into as few fixed-length training sequences as possible.

The plan is made from counts by length alone, which are at most one number per possible length, so the
driver's work does not grow with the corpus:

1. Large pieces, in descending length, are cut into groups of equal cardinality, and each group's
   lengths are rounded up to its longest (linear grouping).
2. The few rounded sizes are packed by a linear program over configurations, which say how many
   pieces of each size share a sequence. New configurations come from a knapsack over its prices.
3. The actual pieces take the places of the rounded ones.
4. Small pieces fill the room that is left, longest first, each where it fits most tightly.

Spark ranks the pieces within their length and computes every piece's place from its rank.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footreach.llm.words import list_array, slices, spread, word_table
from footreach.session import cut_lineage

PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
IDS = "array<int>"

#: Encoded parts of words that a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 300_000

#: Bytes of text encoded at once; more text repeats more of its words.
SLICE = 2 << 20

#: How the tokenizer cuts words, in lower case, into parts that it encodes one by one.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordTokenizer:
    """Token ids of whole texts from a lower-case tokenizer with word ends, which drops white space.

    Texts consist of the same words again and again, and words of the same parts. Each part is encoded
    once, many in one call, and told from the next by the end mark of its last token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        mark = json.loads(definition)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.cut = regex.compile(PARTS + r"|\n").findall
        self.unusual = regex.compile("[\u03a3\U00010000-\U0010ffff]").search
        self.forget()

    def forget(self) -> None:
        # The line feed that ends a word has number 0 and no ids.
        self.known = {"\n": 0}
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def parts(self, words: pa.Array) -> list[str]:
        """The parts of all words, with a line feed after each word.

        Words are cut together. Where case or composition need more than a look at single letters, or a
        special token occurs, each word is left whole for the tokenizer to cut.
        """
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py() + "\n"
        plain = text.isascii() or not self.unusual(text) and unicodedata.is_normalized("NFC", text)
        if plain and not any(s in text for s in self.special):
            return self.cut(text.lower())
        return [part for word in text.split("\n")[:-1] for part in (word, "\n")]

    def learn(self, new: list[str]) -> None:
        made = np.array(self.tokenizer.encode(" ".join(new), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.is_end[made]) + 1
        sizes = np.diff(ends, prepend=0)
        if any(len(self.cut(p)) != 1 for p in new):
            each = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(new, add_special_tokens=False)]
            made, sizes = np.concatenate(each), np.array([len(e) for e in each])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, made])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """``offsets`` and ``ids``; each text's ids are followed by ``end_id``."""
        bounds, codes, distinct = word_table(texts)
        flat = self.parts(distinct) if len(distinct) else []
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list(dict.fromkeys(p for p in flat if p not in self.known))
        if new:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        # Ids of each distinct word, then of each word in its place.
        pool = self.ids[spread(self.starts[number], self.sizes[number])]
        inside = np.concatenate([[0], np.cumsum(self.sizes[number])[number == 0]])
        lengths = np.diff(inside)[codes]
        edges = np.concatenate([[0], np.cumsum(lengths)])[bounds] + np.arange(len(bounds))
        ids = np.full(int(edges[-1]), end_id, np.uint32)
        within = np.ones(len(ids), bool)
        within[edges[1:] - 1] = False
        ids[within] = pool[spread(inside[:-1][codes], lengths)]
        return edges, ids


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(definition)


def tokens(definition: str, end_id: int = 0):
    """A column function: text to the ids of its tokens and ``end_id`` (null: an empty text)."""

    @F.arrow_udf(IDS)
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_tokenizer(definition)
        for texts in batches:
            parts = [words.encode(part.fill_null(""), end_id) for part in slices(texts, SLICE)]
            made = [list_array(edges, pa.array(ids.view(np.int32))) for edges, ids in parts]
            yield pa.concat_arrays(made) if made else pa.array([], pa.list_(pa.int32()))

    return ids_of


def measured_pieces(definition: str, capacity: int, end_id: int = 0):
    """A column function: text to the place, length and CRC-32 of its pieces of at most ``capacity`` tokens."""

    def measure(words: WordTokenizer, texts: pa.Array) -> pa.Array:
        edges, ids = words.encode(texts, end_id)
        totals = np.diff(edges)
        counts = -(-totals // capacity)
        piece = spread(np.zeros(len(counts), np.int64), counts)
        start = piece * capacity
        length = np.minimum(capacity, np.repeat(totals, counts) - start)
        first = np.repeat(edges[:-1], counts) + start
        data = memoryview(ids.astype("<u4", copy=False)).cast("B")
        crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist())]
        fields = [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
        rows = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"])
        return list_array(np.concatenate([[0], np.cumsum(counts)]), rows)

    @F.arrow_udf(PIECE)
    def pieces_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_tokenizer(definition)
        for texts in batches:
            yield pa.concat_arrays([measure(words, p.fill_null("")) for p in slices(texts, SLICE)] or [measure(words, texts)])

    return pieces_of


def grouped_sizes(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Cut lengths, longest first, into groups of equal cardinality: lists of (length, count)."""
    share = -(-sum(counts.values()) // groups)
    out: list[list[tuple[int, int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = share
            taken = min(left, room)
            out[-1].append((length, taken))
            left, room = left - taken, room - taken
    return out


def best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size make the most valuable sequence (an unbounded knapsack)."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for k in np.flatnonzero(prices > 0):
        size = int(sizes[k])
        for _ in range(capacity // size):
            values = best[:-size] + prices[k]
            better = np.flatnonzero(values > best[size:] + 1e-12) + size
            if not len(better):
                break
            best[better], chosen[better] = values[better - size], k
    taken, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            taken[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return taken


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, so that they hold exactly ``demand`` pieces.

    The linear program is solved by column generation until no new configuration can save more than
    the share ``gap`` of the sequences; its solution is rounded down and the few pieces left over go
    first-fit, longest first.
    """
    k = len(sizes)
    basis = np.diag(np.floor(capacity / sizes))
    use = demand / np.diag(basis)
    for _ in range(60 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        column = best_configuration(sizes, prices, capacity)
        if prices @ column <= 1 + gap:
            break
        change = np.linalg.solve(basis, column)
        with np.errstate(divide="ignore", invalid="ignore"):
            limits = np.where(change > 1e-9, use / change, np.inf)
        leaves = int(limits.argmin())
        step = limits[leaves]
        use = np.maximum(use - step * change, 0)
        use[leaves], basis[:, leaves] = step, column
    whole = np.floor(use + 1e-9).astype(int)
    plan = [(basis[:, j].astype(int), int(whole[j])) for j in range(k) if whole[j]]
    left = demand.astype(int) - sum((c * n for c, n in plan), np.zeros(k, int))
    while left.any():
        taken, room = np.zeros(k, int), capacity
        for j in np.argsort(-sizes, kind="stable"):
            taken[j] = min(left[j], room // sizes[j])
            room -= int(taken[j] * sizes[j])
        often = int((left[taken > 0] // taken[taken > 0]).min())
        plan.append((taken, often))
        left = left - taken * often
    return plan


def place_large(counts: dict[int, int], capacity: int, groups: int) -> tuple[list[tuple[int, int, int]], int]:
    """Places of large pieces by their rank, longest first: rows (first rank, first sequence, pieces a sequence)."""
    full = counts.get(capacity, 0)
    places, sequences = ([(0, 0, 1)] if full else []), full
    rest = {n: c for n, c in counts.items() if n < capacity}
    if not rest:
        return places, sequences
    cut = grouped_sizes(rest, groups)
    demand = np.array([sum(c for _, c in g) for g in cut])
    sizes = np.array([g[0][0] for g in cut])
    same, into = np.unique(sizes, return_inverse=True)
    plan = configurations(same, np.bincount(into, demand), capacity)
    first = full + sum(demand) - np.cumsum(np.bincount(into, demand)).astype(int)
    for taken, often in plan:
        for j in np.flatnonzero(taken):
            places.append((int(first[j]), sequences, int(taken[j])))
            first[j] += taken[j] * often
        sequences += often
    return sorted(places), sequences


def place_small(counts: dict[int, int], gaps: dict[int, int], capacity: int) -> tuple[dict[int, list[tuple[int, int, int]]], int]:
    """Best fit of small pieces into the room that sequences have left.

    ``gaps`` counts sequences by free room. Sequences are numbered by room, least first; new empty ones
    follow. Returns, by length, rows (first rank, first sequence number, pieces a sequence), and how
    many sequences were added.
    """
    number, states = 0, []
    for gap in sorted(gaps):
        states.append((gap, number, gaps[gap]))
        number += gaps[gap]
    old, places = number, {}
    for length in sorted(counts, reverse=True):
        left, rank, rows, kept = counts[length], 0, [], []
        for gap, first, many in sorted(states):
            each = gap // length
            if not left or not each:
                kept.append((gap, first, many))
                continue
            filled = min(many, left // each)
            if filled:
                rows.append((rank, first, each))
                kept.append((gap - each * length, first, filled))
                rank, left = rank + filled * each, left - filled * each
            if filled < many:
                if left:
                    rows.append((rank, first + filled, left))
                    kept.append((gap - left * length, first + filled, 1))
                    rank, left, filled = rank + left, 0, filled + 1
                if filled < many:
                    kept.append((gap, first + filled, many - filled))
        if left:
            each = capacity // length
            rows.append((rank, number, each))
            if left >= each:
                kept.append((capacity - each * length, number, left // each))
            if left % each:
                kept.append((capacity - left % each * length, number + left // each, 1))
            number += -(-left // each)
        states, places[length] = kept, rows
    return places, number - old


def place_of(rank: Column, rows: list[tuple[int, int, int]]) -> Column:
    """The sequence that each rank falls into, by rows (first rank, first sequence, pieces a sequence)."""
    ranks, sequences, each = (np.array(x, np.int64) for x in zip(*rows))

    @F.arrow_udf("bigint")
    def find(values: pa.Array) -> pa.Array:
        value = values.to_numpy(zero_copy_only=False)
        k = np.searchsorted(ranks, value, side="right") - 1
        return pa.array(sequences[k] + (value - ranks[k]) // each[k])

    return find(rank)


def ranked(rows: DataFrame, by: str, counts: dict[int, int], descending: bool, ties: list[str]) -> DataFrame:
    """Number rows from 0 by the small integer column ``by``, as ``rank``, without a global sort.

    ``counts`` holds the rows of each value. Values with many rows are cut into buckets by hash; the
    buckets' counts, at most 5,000 more than there are values, give each bucket its first number.
    """
    spark = rows.sparkSession
    target = max(500, sum(counts.values()) // 5000)
    cut = spark.createDataFrame([(v, -(-n // target)) for v, n in counts.items()], f"{by} bigint, buckets bigint")
    dealt = rows.join(F.broadcast(cut), by).withColumn("bucket", F.expr(f"pmod(xxhash64({', '.join(ties)}), buckets)")).drop("buckets")
    sizes = sorted(((r[by], r["bucket"], r["count"]) for r in dealt.groupBy(by, "bucket").count().collect()), key=lambda r: (-r[0] if descending else r[0], r[1]))
    firsts, total = [], 0
    for value, bucket, n in sizes:
        firsts.append((value, bucket, total))
        total += n
    starts = spark.createDataFrame(firsts, f"{by} bigint, bucket bigint, first bigint")
    order = Window.partitionBy(by, "bucket").orderBy(*ties)
    numbered = dealt.withColumn("within", F.row_number().over(order) - 1).join(F.broadcast(starts), [by, "bucket"])
    return numbered.withColumn("rank", F.col("first") + F.col("within")).drop("bucket", "first", "within")


def best_fit(pieces: DataFrame, capacity: int, groups: int = 60, small: float = 1 / 8) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``.

    Args:
        pieces: columns ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and others, from a written table.
        capacity: tokens a sequence can hold.
        groups: how many sizes large pieces are rounded up to.
        small: pieces up to this share of ``capacity`` fill gaps.

    An empty table gives an empty one. Repeated rows are packed as often as they occur.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    limit = int(capacity * small)
    large = {n: c for n, c in counts.items() if n > limit}
    little = {n: c for n, c in counts.items() if n <= limit}
    ties = ["doc_id", "piece", "start"]
    if not counts:
        return pieces.selectExpr("*", "cast(null as bigint) sequence_id", "cast(null as bigint) offset")
    numbered = ranked(pieces, "length", counts, True, ties)
    placed = []
    gaps: dict[int, int] = {}
    if large:
        rows, _ = place_large(large, capacity, groups)
        big = cut_lineage(numbered.where(F.col("length") > limit).withColumn("sequence_id", place_of(F.col("rank"), rows)))
        placed.append(big.drop("rank"))
    if little:
        if large:
            room = cut_lineage(big.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room")))
            gaps = {r["room"]: r["count"] for r in room.groupBy("room").count().collect()}
        rows, _ = place_small(little, gaps, capacity)
        first, places = sum(large.values()), []
        for length in sorted(little, reverse=True):
            places += [(first + rank, number, each) for rank, number, each in rows[length]]
            first += little[length]
        fill = numbered.where(F.col("length") <= limit).withColumn("number", place_of(F.col("rank"), places)).drop("rank")
        if large:
            slots = ranked(room, "room", gaps, False, ["sequence_id"]).select(F.col("rank").alias("number"), "sequence_id")
            # Sequences made for small pieces alone are numbered below zero.
            fill = fill.join(slots, "number", "left").withColumn("sequence_id", F.coalesce("sequence_id", -1 - F.col("number")))
        else:
            fill = fill.withColumn("sequence_id", F.col("number"))
        placed.append(fill.drop("number"))
    out = placed[0] if len(placed) == 1 else placed[0].unionByName(placed[1])
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *ties).rowsBetween(Window.unboundedPreceding, -1)
    return out.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, **options) -> DataFrame:
    """Tokenise whole documents (``doc_id``, ``text``) and pack their pieces.

    A document's ids are its tokens and ``end_id``; a null or empty text is ``end_id`` alone. Only
    documents longer than ``capacity`` are cut. Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``. Other columns of ``docs`` are not read.
    """
    cut = docs.select("doc_id", F.explode(measured_pieces(definition, capacity, end_id)("text")).alias("p"))
    return best_fit(cut_lineage(cut.select("doc_id", "p.*")), capacity, **options).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def sequences(docs: DataFrame, packed: DataFrame, definition: str, end_id: int = 0) -> DataFrame:
    """The packed training sequences themselves: ``sequence_id`` and its token ids in order.

    ``doc_id`` must be unique in ``docs``.
    """
    ids = docs.select("doc_id", tokens(definition, end_id)("text").alias("ids"))
    parts = packed.join(ids, "doc_id").select("sequence_id", "offset", F.expr("slice(ids, cast(start + 1 as int), cast(length as int))").alias("ids"))
    gathered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(gathered, lambda p: p["ids"])).alias("ids"))
