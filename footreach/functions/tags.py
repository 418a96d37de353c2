"""Tag lookups on ``map<string,string>`` columns, matched exactly as mapped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag(key: str, tags: str | Column = "tags") -> Column:
    """Value of ``key`` or null when absent."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.try_element_at(col, F.lit(key))


def has_tag(key: str, tags: str | Column = "tags") -> Column:
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.map_contains_key(col, F.lit(key)), F.lit(False))


def has_any_key(keys: Iterable[str], tags: str | Column = "tags") -> Column:
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(
        F.arrays_overlap(F.map_keys(col), F.array(*[F.lit(k) for k in keys])), F.lit(False)
    )


def first_present(keys: Iterable[str], tags: str | Column = "tags") -> Column:
    """Value of the first key in ``keys`` that the tags carry, else null."""
    return F.coalesce(*[tag(k, tags) for k in keys])


def tag_in(key: str, values: Iterable[str], tags: str | Column = "tags") -> Column:
    """Null-safe ``tags[key] IN values``: false when the key is absent."""
    return F.coalesce(tag(key, tags).isin(list(values)), F.lit(False))


def literal_map(d: Mapping[str, float]) -> Column:
    """A literal ``map<string,double>`` for table lookups inside codegen."""
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(float(v))]
    return F.create_map(*items)
