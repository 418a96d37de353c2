"""Allow or block pages by their address.

A list of keys is stored as a cascade of Bloom filters. The first filter holds the listed keys; the second
holds the keys of the corpus that pass the first by mistake; the third holds listed keys that pass the
second, and so on until no mistake is left. Since the filters were built over every key that the corpus
has, each of its keys gets the right answer, and pages are judged without a join. Lists whose filters are too
large to send to every task are joined instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.session import cut_lineage

#: Bits and probes for each key of a filter: about one foreign key in a hundred passes.
KEY_BITS, PROBES = 10, 7

#: Size in bytes of the largest cascade that is sent to every task.
BROADCAST_BYTES = 256 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z in lower case, and the path after it; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, pattern, 1), UPPER, LOWER), F.regexp_extract(known, pattern, 2)


def _bits(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits that each hash sets in the filter of a level, one row for each probe."""
    h = hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    h ^= h >> np.uint64(29)
    step = (h * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    return ((h + np.arange(PROBES, dtype=np.uint64)[:, None] * (step >> np.uint64(7))) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class Cascade:
    """Bloom filters, each an array of 64-bit words, that alternate between listed and foreign keys."""

    levels: tuple[np.ndarray, ...]

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """How many filters each hash passes before one rejects it."""
        depth, alive = np.zeros(len(hashes), int), np.arange(len(hashes))
        for level, words in enumerate(self.levels):
            at = _bits(hashes[alive], level, 64 * len(words))
            alive = alive[(words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).all(axis=0)]
            depth[alive] += 1
        return depth

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is listed: an odd number of filters let it pass."""
        return self.passed(hashes) % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame, most: int = BROADCAST_BYTES) -> Cascade | None:
    """A cascade that is exact for every ``key`` of ``universe``. Null keys are left out.

    Keys are compared by a 64-bit hash. The filters take about ten bits for each listed key; if they would
    take over ``most`` bytes, there is none.
    """
    keys = listed.select(F.xxhash64("key").alias("hash"), F.lit(1).alias("listed"), "key").unionByName(
        universe.select(F.xxhash64("key").alias("hash"), F.lit(0).alias("listed"), "key")
    )
    every = cut_lineage(keys.where("key is not null").groupBy("hash").agg(F.max("listed").alias("listed")))
    levels: tuple[np.ndarray, ...] = ()
    while True:
        so_far = Cascade(levels)

        def left(batches: Iterator[pa.RecordBatch], so_far=so_far) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                alive = so_far.passed(batch.column(0).to_numpy()) == len(so_far.levels)
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(alive))], names=["hash"])

        level = len(levels)
        wrong = every.where(F.col("listed") == (level + 1) % 2).select("hash").mapInArrow(left, "hash bigint")
        many = wrong.count()
        if not many:
            return so_far
        size = -(-many * KEY_BITS // 64)
        if sum(len(x) for x in levels) * 8 + size * 8 > most:
            return None

        def words(batches: Iterator[pa.RecordBatch], level=level, size=size) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.unique(_bits(batch.column(0).to_numpy(), level, 64 * size))
                word, first = np.unique(at >> 6, return_index=True)
                bits = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first) if len(at) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], names=["word", "bits"])

        table = wrong.mapInArrow(words, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        made = np.zeros(size, np.uint64)
        made[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
        levels += (made,)


def address_keys(host: str, path: str, labels: int, folders: int) -> list[str]:
    """Keys under which an address may be listed, longest first: a host or parent domain and a folder.

    Only keys with up to ``labels`` domain labels and ``folders`` slashes are given.
    """
    if not host:
        return []
    hosts, at = [host] if host.count(".") < labels else [], len(host)
    for _ in range(min(labels, host.count("."))):
        at = host.rfind(".", 0, at)
        hosts.append(host[at + 1 :])
    paths, at = [], -1
    for _ in range(min(folders, path.count("/"))):
        at = path.find("/", at + 1)
        paths.append(path[: at + 1])
    return sorted({h + p for h in hosts for p in paths}, key=lambda k: (-len(k), k))


def _judged_by_join(addressed: DataFrame, rules: DataFrame, listed_hosts: DataFrame) -> DataFrame:
    """The verdicts of ``judge_pages`` for lists of any length."""
    rows = cut_lineage(addressed.withColumn("_row", F.monotonically_increasing_id()))
    # A rule that both allows and blocks, blocks.
    by_key = rules.where(F.col("verdict").isin("allow", "block")).groupBy(F.col("rule").alias("key")).agg(F.max("verdict").alias("verdict"))
    fitting = rows.select("_row", F.posexplode("keys").alias("at", "key")).join(by_key, "key")
    longest = fitting.groupBy("_row").agg(F.min(F.struct("at", "key", "verdict")).alias("best"))
    hosts = listed_hosts.select("host").distinct().withColumn("listed", F.lit("block"))
    verdict = F.coalesce("best.verdict", "listed", F.lit("allow")).alias("verdict")
    return rows.join(longest, "_row", "left").join(hosts, "host", "left").select("page_id", "host", "path", F.col("best.key").alias("rule"), verdict)


def judge_pages(pages: DataFrame, rules: DataFrame, listed_hosts: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides and the ``verdict`` of every page.

    ``rules`` has ``rule`` (a domain and a folder, ending in a slash) and ``verdict`` (allow or block). A
    rule fits its domain and all subdomains, for paths that start with its folder; the longest decides.
    Other pages are blocked if their host is in ``listed_hosts`` (``host``), and allowed if not. A null
    address, or one without ``://``, has an empty host and path and fits no rule. Lists whose filters take
    over ``most`` bytes together are joined to the pages' keys.
    """
    shape = rules.select(
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))), F.max(F.length("rule") - F.length(F.translate("rule", "/", "")))
    ).first()
    labels, folders = (shape[0] or 0), (shape[1] or 0)

    @F.arrow_udf("array<string>")
    def keys_of(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([address_keys(h, p, labels, folders) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.list_(pa.string()))

    host, path = host_and_path(F.col("url"))
    addressed = cut_lineage(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("keys", keys_of("host", "path")))
    universe = addressed.select(F.explode("keys").alias("key")).distinct()
    verdicts = ("allow", "block")
    listed = [(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in verdicts]
    listed.append((listed_hosts.select(F.col("host").alias("key")), addressed.select(F.col("host").alias("key")).distinct()))
    cascades: list[Cascade] = []
    for keys, every in listed:
        made = build_cascade(keys, every, most - sum(x.nbytes for c in cascades for x in c.levels))
        if made is None:
            return _judged_by_join(addressed, rules, listed_hosts)
        cascades.append(made)
    *by_rule, hosts = cascades
    digest = xxhash.xxh64_intdigest

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for names, keys in batches:
            flat, bounds = keys.flatten().to_pylist(), keys.offsets.to_numpy() - keys.offsets[0].as_py()
            hashes = np.array([digest(k, 42) for k in flat], np.uint64)
            held = [c.holds(hashes) for c in by_rule]
            listed = hosts.holds(np.array([digest(h, 42) for h in names.to_pylist()], np.uint64))
            hits = np.flatnonzero(held[0] | held[1])
            first = np.searchsorted(hits, bounds[:-1])
            rows = []
            for k, end, blocked in zip(first.tolist(), bounds[1:].tolist(), listed.tolist()):
                if k < len(hits) and hits[k] < end:
                    rows.append({"rule": flat[hits[k]], "verdict": verdicts[int(held[1][hits[k]])]})
                else:
                    rows.append({"rule": None, "verdict": verdicts[int(blocked)]})
            yield pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    return addressed.select("page_id", "host", "path", judged("host", "keys").alias("j")).select("page_id", "host", "path", "j.*")
