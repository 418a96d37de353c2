"""Exact duplicates by text, with white space left out of the comparison.

Two passes over a Bloom filter tell which hashes may be repeated. The first counts how many documents
set each bit; bits set once are cleared. In the second, a document whose bits are not all left cannot
have an equal and passes straight through. Only the others are shuffled, grouped and compared by their
full hash, so a false positive costs a little shuffling and never a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footreach.session import cut_lineage

#: Bits that one row of the filter holds, as Spark's bitmap functions lay them out.
ROW_BITS = 32768

#: Filter bits for each document: about one unique document in seventy is then taken for a repeat.
BITS_PER_DOCUMENT = 16

#: The filter is broadcast up to this size; a larger one is joined like any other table.
BROADCAST_BYTES = 64 << 20


def text_sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]", ""), 256)


def _with_bits(rows: DataFrame, buckets: int) -> DataFrame:
    """Add the filter row ``_bucket`` and the two bits ``_p``, ``_q`` that a hash sets in it."""
    h = F.xxhash64("text_sha256")
    p = F.shiftrightunsigned(h, 34).bitwiseAND(ROW_BITS - 1).cast("int")
    apart = F.shiftrightunsigned(h, 49).bitwiseAND(ROW_BITS - 1).bitwiseOR(1).cast("int")
    return rows.withColumns({"_bucket": F.pmod(h, F.lit(buckets)).cast("int"), "_p": p, "_q": p.bitwiseXOR(apart)})


def _is_set(position: Column) -> Column:
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.shiftright(byte, 0).bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), position % 8 + 1)) != 0


class RepeatFilter:
    """Tells which hashes may occur more than once. ``hashed`` has the column ``text_sha256``."""

    def __init__(self, hashed: DataFrame):
        self.buckets = max(1, -(-hashed.count() * BITS_PER_DOCUMENT // ROW_BITS))
        bits = _with_bits(hashed.select("text_sha256"), self.buckets).select("_bucket", F.explode(F.array("_p", "_q")).alias("bit"))
        again = bits.groupBy("_bucket", "bit").count().where("count > 1")
        self.rows = cut_lineage(again.groupBy("_bucket").agg(F.bitmap_construct_agg(F.col("bit").cast("bigint")).alias("_bits")))

    def mark(self, hashed: DataFrame) -> DataFrame:
        """Add ``_repeated``: false only for rows whose hash is unique."""
        small = self.buckets * ROW_BITS // 8 <= BROADCAST_BYTES
        rows = F.broadcast(self.rows) if small else self.rows
        maybe = F.coalesce(_is_set(F.col("_p")) & _is_set(F.col("_q")), F.lit(False))
        joined = _with_bits(hashed, self.buckets).join(rows, "_bucket", "left")
        return joined.withColumn("_repeated", maybe).drop("_bucket", "_p", "_q", "_bits")


def _groups(repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may be repeated, equal ones counted, and for each hash which row stays."""
    rows = cut_lineage(repeated.groupBy("text_sha256", "doc_id", "chars").agg(F.count(F.lit(1)).alias("times")))
    # Most code points first, then the smallest doc_id; a null doc_id comes last.
    order = F.struct("chars", F.col("doc_id").isNotNull(), -F.col("doc_id"))
    best = F.max_by(F.struct("doc_id", "chars"), order)
    stays = rows.groupBy("text_sha256").agg(best.alias("best"), F.sum("times").alias("group_size"))
    return rows, cut_lineage(stays.select("text_sha256", F.col("best.doc_id").alias("keep_id"), F.col("best.chars").alias("keep_chars"), "group_size"))


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), text_sha256(F.col("text")).alias("text_sha256"))


def find_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without white space; null counts as empty. Of equal texts the
    one with the most characters stays, then the smallest ``doc_id`` (null last). Of rows that repeat both
    the id and the text, one is kept.
    """
    hashed = cut_lineage(_hashed(docs))
    marked = RepeatFilter(hashed).mark(hashed)
    alone = marked.where(~F.col("_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    rows, stays = _groups(marked.where("_repeated"))
    each = rows.join(stays, "text_sha256").withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("times"))))
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")) & (F.col("nth") == 1)
    return alone.unionByName(each.select("doc_id", "keep_id", "group_size", best.alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, as ``find_duplicates`` chooses, with its own columns."""
    hashed = cut_lineage(_hashed(docs))
    repeats = RepeatFilter(hashed)
    _, stays = _groups(repeats.mark(hashed).where("_repeated"))
    # Each row travels whole in one column, so that no column of its own meets those used here.
    chars = F.coalesce(F.length("text"), F.lit(0))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", chars.alias("chars"), text_sha256(F.col("text")).alias("text_sha256"))
    marked = repeats.mark(rows)
    chosen = marked.where("_repeated").alias("d").join(
        stays.alias("s"),
        (F.col("d.text_sha256") == F.col("s.text_sha256")) & F.col("d.doc_id").eqNullSafe(F.col("s.keep_id")) & (F.col("d.chars") == F.col("s.keep_chars")),
    )
    once = Window.partitionBy("d.text_sha256", "d.doc_id", "d.chars").orderBy("d.doc_id")
    chosen = chosen.withColumn("nth", F.row_number().over(once)).where("nth = 1").select("d.row.*")
    return marked.where(~F.col("_repeated")).select("row.*").unionByName(chosen)
