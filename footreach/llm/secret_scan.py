"""Secrets in documents: passwords, access keys, private keys and long hexadecimal strings.

An inverted index keeps rules from scanning every text. Each rule's expression gives a Boolean query over
trigrams that any match must contain. The index lists, for each of those trigrams and each block of
documents, the documents that contain it. Intersecting and uniting the lists gives a rule's candidates,
and only they are scanned for it. Rules without a mandatory trigram scan every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.llm.trigrams import ANY, alternatives, trigram_query
from footreach.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and how long one of its groups must be for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


#: The rest of a private key behind its BEGIN line: all up to the END line or, without one, headers and base64 text.
#: The last piece may be short; it counts if it has a digit or sign, or ends its line.
_GAP = r"""(?:[\x20\t\r\n"'+,>#*|]|\\+[nrt])"""
_TO_END = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_HEADERS = rf"(?:{_GAP}*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\r\n\\]*+)*+"
_LAST = r"""(?:[A-Za-z]*[0-9+/=][A-Za-z0-9+/=]*|[A-Za-z]+(?![^\r\n"'\\<]))"""
_BASE64 = rf"(?:{_GAP}*+[A-Za-z0-9+/=]{{24,}}+)*+(?:{_GAP}++{_LAST})?"

#: Private keys come first: they are masked whole before another rule can replace a part of them.
RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:{_TO_END}|{_HEADERS}{_BASE64})"),
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)

#: Documents in a block of the index, on average; bounds the length of a posting list.
BLOCK = 4096

SPAN = "struct<kind:string,start:int,end:int>"


def _key() -> Column:
    """What postings call a document. Rows with a null or repeated id share a key; each is verified itself."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))


def build_index(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """Postings of the given trigrams: ``block`` and a map from trigram to the documents that contain it."""
    blocks = max(1, docs.count() // BLOCK)
    lower = docs.select(_key().alias("key"), F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    found = lower.select("key", F.explode(held).alias("trigram"))
    lists = found.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("key").alias("keys"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("postings"))


def _documents_with_all(trigrams: Column) -> Column:
    """The documents of a block that contain every trigram of an array: the intersection of its posting lists."""
    listed = lambda t: F.coalesce(F.element_at("postings", t), F.array().cast("array<bigint>"))
    return F.aggregate(trigrams, listed(F.element_at(trigrams, 1)), lambda keys, t: F.array_intersect(keys, listed(t)))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and the ``kinds`` of rules that its text may match, for rules with mandatory trigrams."""
    sets = [(r.kind, sorted(s)) for r in rules for s in alternatives(trigram_query(r.pattern))]
    index = cut_lineage(build_index(docs, {t for _, s in sets for t in s}))
    queries = F.array(*(F.struct(F.lit(kind).alias("kind"), F.array(*map(F.lit, s)).alias("trigrams")) for kind, s in sets))
    asked = index.select("postings", F.explode(queries).alias("q"))
    pairs = asked.select("q.kind", F.explode(_documents_with_all(F.col("q.trigrams"))).alias("key"))
    return pairs.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _matches(text: Column, rule: Rule) -> Column:
    """Leftmost matches, not overlapping: the text before each, the match, and whether it counts."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    zipped = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), whole.alias("match"), measured.alias("measured"))
    return F.transform(
        zipped,
        lambda m: F.struct(m["before"].alias("before"), m["match"].alias("match"), (F.length(m["measured"]) >= rule.at_least).alias("counts")),
    )


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of the matches that count, in code points."""
    none = F.array().cast(f"array<{SPAN}>")

    def step(state, m):
        start = state["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"))
        spans = F.when(m["counts"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(_matches(text, rule), start, step, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with a column ``_kinds``, and for each rule whether a row must be scanned."""
    indexed = tuple(r for r in rules if trigram_query(r.pattern) != ANY)
    scan = {r.kind: F.lit(True) for r in rules}
    if not indexed:
        return docs, scan
    found = cut_lineage(candidates(docs, indexed)).withColumnRenamed("key", "_key").withColumnRenamed("kinds", "_kinds")
    scan |= {r.kind: F.coalesce(F.array_contains("_kinds", r.kind), F.lit(False)) for r in indexed}
    return docs.withColumn("_key", _key()).join(found, "_key", "left"), scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: the kind, start and end (exclusive, in code points) of every secret.

    Spans are ordered by start, then by the order of ``rules``. Matches of one kind don't overlap; kinds
    may. A null text counts as empty and has no spans. Repeated rows are returned as often as they occur.
    """
    marked, scan = _with_candidates(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rules)
    none = F.array().cast(f"array<{SPAN}>")
    each = [F.when(scan[r.kind], _spans(F.col("text"), r)).otherwise(none) for r in rules]
    place = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    keyed = F.transform(F.flatten(F.array(*each)), lambda s: F.struct(s["start"], F.element_at(place, s["kind"]), s.alias("span")))
    return marked.select("doc_id", F.transform(F.array_sort(keyed), lambda s: s["span"]).alias("spans"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, rule after rule; other columns stay as they are."""
    marked, scan = _with_candidates(docs, rules)
    for rule in rules:
        text = F.col("text")
        parts = F.transform(
            _matches(text, rule), lambda m: F.concat(m["before"], F.when(m["counts"], F.lit(mask)).otherwise(F.coalesce(m["match"], F.lit(""))))
        )
        marked = marked.withColumn("text", F.when(scan[rule.kind] & text.rlike(rule.pattern), F.array_join(parts, "")).otherwise(text))
    return marked.select(docs.columns)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
