"""Byte-pair encoding and decoding with a published vocabulary.

Each piece of text (a word with its leading space, a number, a run of signs or of spaces) starts as
a doubly linked list of single-byte symbols. A priority queue holds the rank of every adjacent pair;
the lowest rank, leftmost first, is merged next. A merge changes its neighbours' pairs, so entries
whose symbols have changed since they were queued are skipped. Decoding concatenates the vocabulary's
byte strings.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from footreach.llm.words import slices

#: How byte-level vocabularies cut text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded pieces that a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent symbols by rank until no listed pair is left.

    ``ranks`` maps a pair of symbols to its rank and the symbol it becomes.
    """
    symbols, n = list(symbols), len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue: list[tuple[int, int, int, int, int]] = []

    def offer(i: int, j: int) -> None:
        pair = symbols[i], symbols[j]
        if pair in ranks:
            rank, made = ranks[pair]
            heapq.heappush(queue, (rank, i, *pair, made))

    for i in range(n - 1):
        offer(i, i + 1)
    while queue:
        _, i, left, right, made = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j == n or symbols[j] != right:
            continue
        symbols[i], symbols[j] = made, -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
            offer(i, after[i])
        if before[i] >= 0:
            offer(before[i], i)
    return [s for s in symbols if s >= 0]


class BytePairs:
    """A byte-level vocabulary: its ids, merge ranks and special tokens, from the JSON text of its file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        value = {letter: b for b, letter in enumerate(letters)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(vocabulary[a], vocabulary[b]): (k, vocabulary[a + b]) for k, (a, b) in enumerate(pairs)}
        self.of_byte = [vocabulary[letter] for letter in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: bytes(value[c] for c in s) for s, i in vocabulary.items()}
        strings |= {i: s.encode() for s, i in self.special.items()}
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.binary())
        self.known: dict[str, list[int]] = {}
        self.pieces = regex.compile(PIECES)
        whole = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut = regex.compile(f"({whole})") if whole else None

    def piece(self, text: str) -> list[int]:
        ids = self.known.get(text)
        if ids is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            ids = merge([self.of_byte[b] for b in text.encode()], self.ranks)
            if len(text) < 64:
                self.known[text] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if self.cut and any(s in text for s in self.special):
            parts = self.cut.split(text)
            return [i for p in parts for i in ([self.special[p]] if p in self.special else self.encode_plain(p))]
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> list[int]:
        known, piece = self.known, self.piece
        return [i for p in self.pieces.findall(text) for i in (known.get(p) or piece(p))]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; bytes that are not UTF-8 become U+FFFD."""
        flat = self.strings.take(ids.flatten())
        edges = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1, flat.offset * 4)
        bounds = ids.offsets.to_numpy()
        offsets = edges[bounds - bounds[0]].copy()
        joined = pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(offsets), flat.buffers()[2]])
        try:
            joined.validate(full=True)
            return joined
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in joined.view(pa.binary()).to_pylist()], pa.string())


def encoder(definition: str):
    """A column function: text to the array of its token ids (null: an empty array)."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(definition)
        for texts in batches:
            parts = [pa.array([pairs.encode(t or "") for t in part.to_pylist()], pa.list_(pa.int32())) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(definition: str):
    """A column function: array of token ids to text (null: an empty text)."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(definition)
        for ids in batches:
            if ids.null_count:
                ids = ids.fill_null(pa.scalar([], ids.type))
            step = 2000
            parts = [pairs.decode(ids.slice(k, step)) for k in range(0, len(ids), step)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode


def id_digest(ids: Column) -> Column:
    """Lowercase hex SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
