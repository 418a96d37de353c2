"""Which trigrams a text must hold for a regular expression to match it."""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser

#: A query is a trigram, ("and", queries), ("or", queries), or ANY where nothing is mandatory.
ANY = ("and", frozenset())

#: Strings that are spelled out in full before they are reduced to trigrams.
MOST_STRINGS = 64


def both(queries) -> object:
    parts = frozenset(q for q in queries if q != ANY)
    return next(iter(parts)) if len(parts) == 1 else ("and", parts)


def either(queries) -> object:
    parts = frozenset(queries)
    return ANY if ANY in parts else next(iter(parts)) if len(parts) == 1 else ("or", parts)


def of_strings(strings: set[str]) -> object:
    """One of the strings occurs, so all trigrams of one of them do."""
    return either(both(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _node(op, value) -> tuple[set[str] | None, object]:
    """What a node matches as a small set of strings, if it is one, and else a query for it."""
    if op is ops.LITERAL:
        return {chr(value).lower()}, ANY
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}, ANY
    if op is ops.SUBPATTERN:
        return _sequence(value[-1])
    if op is ops.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), ANY
        return None, either(query if strings is None else of_strings(strings) for strings, query in parts)
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, ANY
        return None, ANY if not least else query if strings is None else of_strings(strings)
    if op is ops.AT:
        return {""}, ANY
    return None, ANY


def _sequence(nodes) -> tuple[set[str] | None, object]:
    strings, queries, whole = {""}, [], True
    for op, value in nodes:
        more, query = _node(op, value)
        if more is not None and len(strings) * len(more) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, more)}
            continue
        queries += [of_strings(strings), query if more is None else of_strings(more)]
        strings, whole = {""}, False
    return (strings, ANY) if whole else (None, both([*queries, of_strings(strings)]))


def trigram_query(pattern: str) -> object:
    """The Boolean query, in lower case, that every text matching ``pattern`` satisfies in lower case."""
    strings, query = _sequence(_parser.parse(pattern))
    return query if strings is None else of_strings(strings)


def alternatives(query: object) -> set[frozenset[str]]:
    """The query as the smallest sets of trigrams of which a text must hold one set in full."""
    if isinstance(query, str):
        return {frozenset([query])}
    parts = list(map(alternatives, query[1]))
    sets = set().union(*parts) if query[0] == "or" else {frozenset().union(*chosen) for chosen in product(*parts)}
    return {s for s in sets if not any(other < s for other in sets)}
