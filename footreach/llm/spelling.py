"""Group spelling variants: words one letter apart, each led back to its most frequent form.

The vocabulary is indexed by bits: for each position and letter, one bit per word says whether the word has
that letter there. A query word is then compared with 64 words at once. Going through its letters, a set of
words without an error and a set with one error are kept side by side; a letter too many or too few shifts
the positions of the second set by one (after Wu and Manber, *Fast Text Searching Allowing Errors*, 1992).

Two words of at least six letters that differ in one letter share their first three or their last three, so
the vocabulary is indexed by these. Groups of words are cut into blocks; no task holds more than two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.llm.url_filter import LOWER, UPPER
from footreach.session import cut_lineage

#: Letters at either end that two near words have in common, and the shortest words for which that holds.
END, SHORTEST = 3, 6

#: Words of a block, at about so many.
BLOCK_WORDS = 40_000

#: Bits of intermediate results that a task holds at once.
HELD_BITS = 1 << 26


def words_of(text: Column) -> Column:
    """Runs of Latin letters of at least six, A-Z in lower case. Null gives null."""
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{SHORTEST},}})"), F.lit(1))
    return F.transform(runs, lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, UPPER, LOWER)))


def _indexed(codes: np.ndarray, letters: int) -> np.ndarray:
    """Bits by position and letter: whether each word (a row of letter codes) has that letter there."""
    count, length = codes.shape
    words = -(-count // 64)
    bits = np.zeros((length, letters, words * 64), bool)
    bits[np.arange(length)[None, :], codes, np.arange(count)[:, None]] = True
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def _near(queries: np.ndarray, index: np.ndarray, from_start: bool) -> np.ndarray:
    """For each query, the bits of indexed words with exactly one letter replaced, too many or too few.

    Pairs that share their first letters belong to the groups by first letters: with ``from_start`` false
    they are left out.
    """
    length, longer = queries.shape[1], index.shape[0] - queries.shape[1]
    every = np.full((len(queries), index.shape[2]), ~np.uint64(0))
    exact, wrong, start = every, np.zeros_like(every), None
    for i in range(length):
        letter = queries[:, i]
        if longer == 0:
            has = index[i, letter]
            wrong = (wrong & has) | (exact & ~has)
        elif longer == 1:
            # The indexed word's letter at an earlier position is skipped.
            wrong = (wrong | exact) & index[i + 1, letter]
            has = index[i, letter]
        else:
            # The query's letter is skipped, or an earlier one was.
            wrong = exact | (wrong & index[i - 1, letter] if i else wrong)
            has = index[i, letter] if i < index.shape[0] else np.zeros_like(every)
        exact = exact & has
        if i == END - 1:
            start = exact
    if longer == 1:
        wrong = wrong | exact
    return wrong if from_start else wrong & ~start


def _codes(words: pa.Array, letters: np.ndarray) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return np.searchsorted(letters, points).reshape(len(words), -1)


def _compare(queries: pa.Table, indexed: pa.Table, from_start: bool) -> pa.Table:
    """For each query with near words: how many, and the most frequent (ties: first in code-point order)."""
    letters = np.unique(np.frombuffer("".join(queries["word"].to_pylist() + indexed["word"].to_pylist()).encode("utf-32-le"), np.uint32))
    indexed = indexed.sort_by([("n", "descending"), ("word", "ascending")])
    sizes, lengths = indexed["size"].to_numpy(), queries["size"].to_numpy()
    by_size = {}
    for size in np.unique(sizes):
        words = indexed.filter(pa.array(sizes == size))
        by_size[size] = words, _indexed(_codes(words["word"].combine_chunks(), letters), len(letters))
    parts = []
    for length in np.unique(lengths):
        asked = queries["word"].filter(pa.array(lengths == length)).combine_chunks()
        for size in (length - 1, length, length + 1):
            if size not in by_size:
                continue
            words, index = by_size[size]
            step = max(1, HELD_BITS // (64 * index.shape[2]))
            for k in range(0, len(asked), step):
                some = asked.slice(k, step)
                bits = _near(_codes(some, letters), index, from_start)
                if len(words) % 64:
                    bits[:, -1] &= np.uint64((1 << len(words) % 64) - 1)
                count = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
                hit = np.flatnonzero(count)
                where = (bits[hit] != 0).argmax(axis=1)
                lowest = bits[hit, where]
                best = pa.array(64 * where + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1)))
                found = [some.take(pa.array(hit)), pa.array(count[hit]), words["n"].take(best), words["word"].take(best)]
                parts.append(pa.table(found, names=["word", "n_near", "form_n", "form"]))
    empty = pa.table({"word": pa.array([], "string"), "n_near": pa.array([], "int64"), "form_n": pa.array([], "int64"), "form": pa.array([], "string")})
    return pa.concat_tables(parts or [empty])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word ``form`` with its ``form_n``, for words that have any.

    ``vocabulary`` has distinct words of at least six letters (``word``) and their frequency (``n``).
    """
    ends = F.array(F.substring("word", 1, END), F.concat(F.lit("."), F.substring("word", -END, END)))
    keyed = vocabulary.select("word", "n", F.length("word").alias("size"), F.explode(ends).alias("end"))
    blocks = keyed.groupBy("end").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    placed = keyed.join(F.broadcast(blocks), "end").withColumn("block", own)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    names = ["end", "asks", "asked", "word", "n", "size"]
    queries = placed.select("end", "block", F.explode(every), "word", "n", "size").toDF(*names)
    indexed = placed.select("end", F.explode(every), "block", "word", "n", "size").toDF(*names)

    def compare(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        return _compare(left, right, from_start=not key[0].as_py().startswith("."))

    found = queries.groupBy(names[:3]).cogroup(indexed.groupBy(names[:3])).applyInArrow(compare, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where each chain of forms ends. Every round doubles the distance looked ahead."""
    chains = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut_lineage(chains.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        chains = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return chains


def group_variants(words: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """Lead every word that occurs at least ``least`` times back to the form that it is a variant of.

    ``words`` has one row for each occurrence (``word``). Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``. A word's form is its most frequent near word, if that is at least ``times`` as
    frequent, else null; its root is where the forms lead, or the word itself. Null and shorter words than
    six letters are left out. Since a form is more frequent than its variants, chains end.
    """
    counted = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = cut_lineage(counted.where(F.col("n") >= least))
    near = cut_lineage(near_words(vocabulary))
    joined = vocabulary.join(near, "word", "left")
    led = F.col("form_n") >= F.lit(times) * F.col("n")
    formed = cut_lineage(joined.select("word", F.when(led, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("form_n")).alias("form_n")))
    roots = _roots(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
