"""Tell documents worth keeping from junk, line by line.

A linear-chain conditional random field labels each line of a text as content or boilerplate: a line's
own features speak for one label, and neighbouring lines tend to share theirs. Viterbi decoding finds the
most likely labels of all lines together. The share of words in content lines decides about the document.

The field is fitted on a bounded sample of documents with known quality, whose lines take their document's
label, by gradient ascent on the likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.llm.words import rolling_hashes, slices, split_words, window_starts, word_hashes

SYMBOLS = "[#*$%&|<>]"

#: Words in the windows whose repetition within a text counts against it.
REPEAT_WINDOW = 8

#: What the field knows of a line, in this order.
FEATURES = (
    "always 1",
    "logarithm of the number of words",
    "mean length of its words",
    "share of words in capitals",
    "share of words with symbols",
    "share of words with digits",
    "share of words with repeated punctuation",
    "share of words equal to the word before",
    "share of words in windows that repeat in the text",
    "equal to an earlier line",
    "ends like a sentence",
)

BASE = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"


@dataclass(frozen=True)
class LineField:
    """Weights of the field: of each feature for content, and of each pair of labels in sequence."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts for each text; for each line that has words its features, its words, and each text's line offsets."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    line_bounds = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    offsets, words = split_words(lines)
    text_offsets = offsets[line_bounds]
    n = np.diff(offsets)
    hashes = word_hashes(words)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False)

    # Windows found twice within a text: hashes are told apart by text, then counted together.
    rolled = rolling_hashes(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(window_starts(text_offsets, REPEAT_WINDOW)[: len(rolled)])
    text_of_word = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(text_offsets))
    _, group, many = np.unique(rolled[at] ^ (text_of_word[at] * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    again = at[many[group] > 1]
    cover = np.zeros(len(words) + 1, np.int32)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    # Lines equal to an earlier one of the same text.
    code = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    real = np.flatnonzero(n > 0)
    _, first = np.unique(text_of_line[real] * (len(lines) + 1) + code[real], return_index=True)
    earlier = np.zeros(len(lines), bool)
    earlier[real] = True
    earlier[real[first]] = False

    counts = {
        "n_words": np.diff(text_offsets),
        "word_chars": _sums(chars, text_offsets),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": _sums(earlier, line_bounds),
        "n_repeat_words": _sums(repeated, text_offsets),
    }
    holds = lambda pattern: pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
    capitals = pc.utf8_is_upper(words).to_numpy(zero_copy_only=False) & (chars > 1)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    same[offsets[:-1][n > 0]] = False
    ends = pc.match_substring_regex(lines, r"[.!?…。][\"')\]]*\s*$").to_numpy(zero_copy_only=False)
    each = np.maximum(n, 1)
    columns = [np.ones(len(lines)), np.log1p(n), _sums(chars, offsets) / each]
    columns += [_sums(x, offsets) / each for x in (capitals, holds(SYMBOLS), holds("[0-9]"), holds(r"[!?.,;:]{2}"), same, repeated)]
    features = np.stack([*columns, earlier, ends], axis=1)[real]
    return counts, features, n[real], np.searchsorted(real, line_bounds)


def decode(field: LineField, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely labels of every text's lines, true for content."""
    score = (((features - field.mean) / field.scale) @ field.weights).tolist()
    (bb, bc), (cb, cc) = field.steps.tolist()
    labels = np.zeros(len(score), bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if a == b:
            continue
        junk, content, back = 0.0, score[a], []
        for s in score[a + 1 : b]:
            from_content = content + cb > junk + bb, content + cc > junk + bc
            junk, content = max(content + cb, junk + bb), max(content + cc, junk + bc) + s
            back.append(from_content)
        label = content > junk
        labels[b - 1] = label
        for i in range(b - 2, a - 1, -1):
            label = back[i - a][label]
            labels[i] = label
    return labels


def fit(sequences: list[tuple[np.ndarray, bool]], steps: int = 120, rate: float = 0.1, prior: float = 1e-3, longest: int = 100) -> LineField:
    """Fit the field to sequences of line features with one known label each.

    Sequences over ``longest`` lines are cut into several. Both labels count the same in total.
    """
    parts = [(f[k : k + longest], good) for f, good in sequences for k in range(0, len(f), longest)]
    if not parts:
        k = len(FEATURES)
        return LineField(np.zeros(k), np.ones(k), np.eye(k)[0], np.zeros((2, 2)))
    every = np.concatenate([f for f, _ in parts])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    mean[0], scale[0] = 0, 1
    lengths = np.array([len(f) for f, _ in parts])
    label = np.array([int(good) for _, good in parts])
    x = np.zeros((len(parts), lengths.max(), every.shape[1]))
    for i, (f, _) in enumerate(parts):
        x[i, : len(f)] = (f - mean) / scale
    there = np.arange(x.shape[1]) < lengths[:, None]
    weight = 1 / np.maximum(np.bincount(label, minlength=2), 1)[label] / 2
    params = np.zeros(every.shape[1] + 4)
    moment, spread = np.zeros_like(params), np.zeros_like(params)
    for turn in range(1, steps + 1):
        w, t = params[:-4], params[-4:].reshape(2, 2)
        emit = np.stack([np.zeros(x.shape[:2]), x @ w], axis=2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for k in range(1, x.shape[1]):
            ahead[:, k] = np.logaddexp(ahead[:, k - 1, :1] + t[0], ahead[:, k - 1, 1:] + t[1]) + emit[:, k]
        for k in range(x.shape[1] - 2, -1, -1):
            later = behind[:, k + 1] + emit[:, k + 1]
            behind[:, k] = np.where(there[:, k + 1, None], np.logaddexp(later[:, :1] + t[:, 0], later[:, 1:] + t[:, 1]), 0)
        total = np.logaddexp(*np.moveaxis(ahead[np.arange(len(parts)), lengths - 1], 1, 0))
        content = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * there
        gradient = np.einsum("n,nk,nkf->f", weight, (label[:, None] - content) * there, x)
        joint = np.exp(ahead[:, :-1, :, None] + t + (behind + emit)[:, 1:, None, :] - total[:, None, None, None])
        joint = np.einsum("n,nkab->ab", weight, joint * there[:, 1:, None, None])
        seen = np.zeros((2, 2))
        np.add.at(seen, (label, label), weight * (lengths - 1))
        step = np.concatenate([gradient, (seen - joint).ravel()]) - prior * params
        moment, spread = 0.9 * moment + 0.1 * step, 0.99 * spread + 0.01 * step**2
        params = params + rate * (moment / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return LineField(mean, scale, params[:-4], params[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 500) -> LineField:
    """Fit the field on at most ``most_documents`` documents of each quality, chosen by hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). The sample's size is all that limits it; each
    chosen document is used whole. Without labels, every line counts as content.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(most_documents) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                _, features, _, _ = measure(batch.column(0).slice(k, 1).fill_null(""))
                row = [pa.array([features.astype(np.float32).tobytes()]), batch.column(1).slice(k, 1)]
                yield pa.RecordBatch.from_arrays(row, names=["features", "quality"])

    rows = sample.select("text", F.col("quality").cast("int")).mapInArrow(lines, "features binary, quality int").collect()
    width = len(FEATURES)
    return fit([(np.frombuffer(r["features"], np.float32).reshape(-1, width).astype(float), r["quality"] == 1) for r in rows])


def judge(field: LineField, least_content: float = 0.5, least_words: int = 20, most_repeated: int = 30):
    """A column function: text to its counts, ``base_failed``, ``content_share`` and ``kept``."""
    kind = f"{BASE[:-1]},base_failed:boolean,content_share:double,kept:boolean>"

    @F.arrow_udf(kind)
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for part in [*slices(texts)] or [texts]:
                counts, features, words, offsets = measure(part.fill_null(""))
                content = _sums(words * decode(field, features, offsets), offsets)
                n = counts["n_words"]
                failed = (n < least_words) | (100 * counts["n_repeat_words"] > most_repeated * n)
                share = content / np.maximum(n, 1)
                columns = counts | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= least_content)}
                out.append(pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns)))
            yield pa.concat_arrays(out)

    return judged


def judge_documents(docs: DataFrame, field: LineField, **limits) -> DataFrame:
    """Per document: ``doc_id``, its counts, ``base_failed``, ``content_share`` and ``kept``.

    A text fails outright with fewer than ``least_words`` words, or when over ``most_repeated`` percent of
    them lie in 8-word windows found twice. Else it is kept if at least ``least_content`` of its words are
    in content lines. A null text has no words and fails. Repeated rows are judged alike.
    """
    return docs.select("doc_id", judge(field, **limits)("text").alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame, field: LineField, **limits) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns."""
    return docs.withColumn("_kept", judge(field, **limits)("text")["kept"]).where("_kept").select(docs.columns)
