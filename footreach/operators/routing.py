"""Fastest walking routes from each stop to the houses it is paired with.

The route minimises cost (milliseconds) and reports its length (millimetres), so a longer way round can
win when it is faster. Routes run from the stop to the house, respect one-way directions and pay for the
signals they pass and for the turns that a profile puts a price on. Only where the price depends on the direction
are routes searched from edge to edge.

The network is cut into square tiles. Nearly every route stays near its stop, so a first pass searches blocks
of tiles: a task takes a block's stops, with the streets of the block and of a ring of tiles round it. A route
is final if it costs no more than the cheapest way out of the ring. A house is out of reach for good if all
that leads to it lies within the ring, without the stop.

Only pairs left open by this are searched tile by tile. In each round a task takes one tile, with the labels
that have reached it: for each stop, which of the tile's vertices can be reached at what cost. It searches this
tile alone and returns the houses found in it and the vertices of other tiles that its streets lead to. These
are the next round's labels, as far as they beat earlier ones and can still lead to a better route. So no task
ever holds more than a block and its ring, however long the detour or distant the pair, and the result is that
of a search over the whole network.

A house that no walk leads to would send its stop's labels all over the map. Pairs in different components
of the network are therefore left out, and pairs still open after some rounds are also searched backwards:
from a house that can't be entered, the backward search ends at once.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.operators.network import Network, turn_penalties
from footreach.operators.profile import DEFAULT_PROFILE, FootProfile
from footreach.session import cut_lineage

log = logging.getLogger(__name__)

#: Side of a tile in metres.
TILE_M = 2000.0

#: Tiles along the side of a block. The ring round a block is one tile wide.
BLOCK = 4

#: Labels and targets of a tile or block that one task takes; one with more is searched in several tasks.
ASKED_PER_TASK = 50_000

#: Labels that a task keeps at once while it searches a block, and how much further, in milliseconds, it looks in each step.
LABELS_AT_ONCE, STEP_MS = 8_000_000, 120_000

#: The label of what isn't reached.
FAR = np.iinfo(np.int64).max

#: Rounds before open pairs are searched backwards too.
PATIENCE = 3

_STEP = "struct<vertex:bigint,tile:bigint>"
_FOUND = f"source bigint, target bigint, vertex bigint, tile bigint, weight bigint, length bigint, via array<{_STEP}>"
_FOUND_COLS = ["source", "target", "vertex", "tile", "weight", "length", "via"]
_VIA = pa.list_(pa.struct([("vertex", pa.int64()), ("tile", pa.int64())]))
_SNAP_COLS = [
    "way_id", "pos", "va", "vb", "fraction", "length_mm", "weight_ms", "fwd", "bwd", "a_signal", "b_signal", "ax", "ay", "bx", "by",
]


def _number(x: Column, y: Column) -> Column:
    return x.cast("long") * F.lit(1 << 32) + y.cast("long")


def _row(number: Column) -> Column:
    return F.pmod(number + F.lit(1 << 31), F.lit(1 << 32)) - F.lit(1 << 31)


def _column(number: Column) -> Column:
    return F.shiftright(number - _row(number), 32)


def _place(number: int) -> tuple[int, int]:
    """Column and row of a tile or block."""
    y = (number + (1 << 31)) % (1 << 32) - (1 << 31)
    return (number - y) >> 32, y


def tile_of(x: Column, y: Column) -> Column:
    """The number of the tile that holds a point of the plane."""
    return _number(F.floor(x / TILE_M), F.floor(y / TILE_M))


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64()] * 6 + [_VIA]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=_FOUND_COLS)


def _part(share: Column, whole: Column) -> Column:
    return F.floor(share * whole + F.lit(0.5)).cast("long")


class Neighbourhood:
    """The streets of a block and its ring. What lies beyond is known only by the arcs that lead there and back.

    Vertices go by their place in ``vertices``. A label is one number, the weight in its upper bits and the length
    in its lower ones. Many sources are searched side by side, so that each step is a few operations on arrays.
    """

    def __init__(self, arcs: dict[str, np.ndarray], inside: Callable[[int], bool]):
        """``arcs`` has src, dst, weight, length, tile and dst_tile; ``inside`` tells which tiles belong to it."""
        self.vertices, ends = np.unique(np.concatenate([arcs["src"], arcs["dst"]]), return_inverse=True)
        self.tile = np.zeros(len(self.vertices), np.int64)
        self.tile[ends] = np.concatenate([arcs["tile"], arcs["dst_tile"]])
        tiles, at = np.unique(self.tile, return_inverse=True)
        self.outside = ~np.array([inside(tile) for tile in tiles.tolist()], bool)[at]
        self._src, self._dst = np.split(ends, 2)
        onward = np.flatnonzero(~self.outside[self._src])
        onward = onward[np.argsort(self._src[onward], kind="stable")]
        self._leading = [column[onward] for column in (self._dst, arcs["weight"], arcs["length"])]
        self._first = np.searchsorted(self._src[onward], np.arange(len(self.vertices) + 1))
        self._before: tuple[np.ndarray, np.ndarray] | None = None

    def places(self, vertices: np.ndarray) -> np.ndarray:
        """Where the vertices stand; -1 for one that no arc here meets, which lies beyond."""
        if not len(self.vertices):
            return np.full(len(vertices), -1)
        at = np.minimum(np.searchsorted(self.vertices, vertices), len(self.vertices) - 1)
        return np.where(self.vertices[at] == vertices, at, -1)

    def search(self, starts: list, ends: list, spelt: bool = True) -> Iterator[tuple]:
        """(target, vertex, weight, length, way) of one source's targets, where ``way`` lists the vertices passed if ``spelt``.

        ``starts`` are (vertex, weight, length), ``ends`` (target, vertex, weight, length). A target that may have
        a better way through the streets beyond has no vertex; one that no walk leads to is left out.
        """
        tables = []
        for rows, names in (starts, ["vertex", "weight", "length"]), (ends, ["target", "vertex", "weight", "length"]):
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            tables.append(dict(zip(names, columns)) | {"source": np.zeros(len(rows), np.int64)})
        for _, *columns, ways in self.search_all(*tables, spelt):
            walks = defaultdict(list)
            for row, _, vertex in reversed(list(zip(*(column.tolist() for column in ways or ())))):
                walks[row].append(vertex)
            for row, (target, vertex, weight, length) in enumerate(zip(*(column.tolist() for column in columns))):
                yield (target, None, None, None, None) if vertex < 0 else (target, vertex, weight, length, walks[row] if spelt else None)

    def search_all(self, starts: dict[str, np.ndarray], ends: dict[str, np.ndarray], spelt: bool = True) -> Iterator[tuple]:
        """Arrays (source, target, vertex, weight, length, ways) of the targets that are reached, or may be through the streets beyond.

        ``starts`` has source, vertex, weight and length, ``ends`` also target. A target that may have a better way
        through the streets beyond has the vertex -1; one that no walk leads to is left out. ``ways`` are the vertices
        passed, as (number of the row, steps to the target, vertex), if ``spelt``.
        """
        # No walk passes an arc twice, so lengths never reach the bits of the weight.
        bits = int(self._leading[2].sum() + starts["length"].max(initial=0) + ends["length"].max(initial=0)).bit_length()
        sources = np.unique(starts["source"])
        at_once = max(1, LABELS_AT_ONCE // max(1, len(self.vertices)))
        by = {"starts": np.searchsorted(sources, starts["source"]), "ends": np.searchsorted(sources, ends["source"])}
        order = {name: np.argsort(numbers, kind="stable") for name, numbers in by.items()}
        for first in range(0, len(sources), at_once):
            some = {}
            for name, table in (("starts", starts), ("ends", ends)):
                rows = order[name][slice(*np.searchsorted(by[name], [first, first + at_once], sorter=order[name]))]
                some[name] = {column: values[rows] for column, values in table.items()} | {"source": by[name][rows] - first}
            source, *found = self._search(some["starts"], some["ends"], min(at_once, len(sources) - first), bits, spelt)
            yield sources[first + source], *found

    def _search(self, starts: dict[str, np.ndarray], ends: dict[str, np.ndarray], n: int, bits: int, spelt: bool) -> tuple:
        size, most = len(self.vertices), 1 << (61 - bits)
        to, weight, length = self._leading
        costs = (np.minimum(weight, most) << bits) + length
        labels, before, turn = np.full(n * size, FAR), np.full(n * size if spelt else 0, -1, np.int32), np.empty(n * size, np.int32)
        # The cheapest way out; what costs more than a label can say counts as beyond, too.
        limit = np.full(n, FAR)
        at, label = starts["source"] * size + starts["vertex"], (np.minimum(starts["weight"], most) << bits) + starts["length"]
        known = (starts["vertex"] >= 0) & (label < most << bits)
        known[known] = ~self.outside[starts["vertex"][known]]
        np.minimum.at(limit, starts["source"][~known], label[~known])
        np.minimum.at(labels, at[known], label[known])
        waiting = np.unique(at[known])
        goal = ends["source"] * size + ends["vertex"]
        within = ends["vertex"] >= 0
        wanted, bound = np.unique(goal[within]), STEP_MS << bits
        nowhere = np.bincount(ends["source"][~within], minlength=n) > 0
        while len(waiting):
            near = labels[waiting] < bound
            now, waiting = waiting[near], [waiting[~near]]
            while len(now):
                vertex = now % size
                fan = self._first[vertex + 1] - self._first[vertex]
                arc = np.repeat(self._first[vertex] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
                reached, label = np.repeat(now - vertex, fan) + to[arc], np.repeat(labels[now], fan) + costs[arc]
                better = np.flatnonzero(label < labels[reached])
                reached, label = reached[better], label[better]
                np.minimum.at(labels, reached, label)
                best = np.flatnonzero(label == labels[reached])
                turn[reached[best]] = best
                best = best[turn[reached[best]] == best]
                reached, label = reached[best], label[best]
                if spelt:
                    before[reached] = np.repeat(vertex, fan)[better[best]]
                out = self.outside[reached % size] | (label >= most << bits)
                np.minimum.at(limit, reached[out] // size, label[out])
                near = label < bound
                waiting.append(reached[~out & ~near])
                now = reached[~out & near]
            # All labels below the bound are final. A source goes on while it misses a target and has met no way out.
            wanted = wanted[labels[wanted] >= bound]
            going = (nowhere | (np.bincount(wanted // size, minlength=n) > 0)) & (limit >= bound)
            waiting = np.unique(np.concatenate(waiting))
            waiting = waiting[going[waiting // size] & (labels[waiting] >= bound)]
            bound = max(bound, int(labels[waiting].min(initial=FAR)) if len(waiting) else 0) + (STEP_MS << bits)
        return self._reached(starts, ends, labels, before, limit, goal, bits, spelt)

    def _reached(self, starts: dict[str, np.ndarray], ends: dict[str, np.ndarray], labels: np.ndarray, before: np.ndarray, limit: np.ndarray, goal: np.ndarray, bits: int, spelt: bool) -> tuple:
        """The best way into each target, from the labels of the vertices that lead to it."""
        size = len(self.vertices)
        label = np.where(ends["vertex"] >= 0, labels[goal] if len(labels) else FAR, FAR)
        whole = np.where(label < FAR, label + (np.minimum(ends["weight"], 1 << (61 - bits)) << bits) + ends["length"], FAR)
        order = np.lexsort((self.vertices[ends["vertex"]] if size else ends["vertex"], whole, ends["target"], ends["source"]))
        source, target = ends["source"][order], ends["target"][order]
        first = np.flatnonzero(np.concatenate([[True], (source[1:] != source[:-1]) | (target[1:] != target[:-1])])[: len(order)])
        best, until = order[first], limit[source[first]]
        # A way is the best if it costs no more than the way out, or if all vertices into the target do.
        last = np.maximum.reduceat(label[order], first) if len(first) else label[:0]
        final = (whole[best] < FAR) & ((whole[best] <= until) | (last <= until))
        is_open = ~final & (until < FAR)
        for i in np.flatnonzero(is_open).tolist():
            into = ends["vertex"][order[first[i] : first[i + 1] if i + 1 < len(first) else None]]
            is_open[i] = not self._closed(into.tolist(), set(starts["vertex"][starts["source"] == source[first[i]]].tolist()))
        kept = final | is_open
        best, final = best[kept], final[kept]
        vertex = np.where(final, ends["vertex"][best], -1)
        ways = self._ways(goal[best], final, before) if spelt else None
        return ends["source"][best], ends["target"][best], vertex, whole[best] >> bits, whole[best] & ((1 << bits) - 1), ways

    def _ways(self, at: np.ndarray, final: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size, row, steps = len(self.vertices), np.flatnonzero(final), []
        at = at[row]
        while len(row):
            vertex = at % size
            steps.append((row, np.full(len(row), len(steps)), vertex))
            more = before[at] >= 0
            at, row = (at - vertex + before[at])[more], row[more]
        return tuple(np.concatenate(column) for column in zip(*steps)) if steps else (row, row, row)

    def _closed(self, ends: list, starts: set) -> bool:
        """Whether all vertices from which ``ends`` can be reached lie inside, and none of ``starts`` is among them."""
        if self._before is None:
            order = np.argsort(self._dst, kind="stable")
            self._before = self._src[order], np.searchsorted(self._dst[order], np.arange(len(self.vertices) + 1))
        sources, first = self._before
        seen, stack = set(ends), list(ends)
        while stack:
            vertex = stack.pop()
            if vertex < 0 or vertex in starts or self.outside[vertex]:
                return False
            fresh = set(sources[first[vertex] : first[vertex + 1]].tolist()) - seen
            seen |= fresh
            stack += fresh
        return True


def search_stop(edges: pd.DataFrame, targets: pd.DataFrame, wait_ms: int, with_paths: bool) -> pd.DataFrame:
    """One stop's fastest walks on the streets round it, one row for each house of ``targets``.

    ``src_in`` and ``dst_in`` of the directed ``edges`` tell which ends lie within the known surroundings. A house
    that isn't ``resolved`` may have a better way, or its only one, through the streets beyond.
    """

    def part(share: float, whole: int) -> int:
        return math.floor(share * whole + 0.5)

    signals = set(edges.loc[edges["src_signal"], "src"])
    cost = edges["weight_ms"] + edges["src_signal"] * wait_ms
    columns = {"src": edges["src"], "dst": edges["dst"], "weight": cost, "length": edges["length_mm"], "tile": edges["src_in"], "dst_tile": edges["dst_in"]}
    streets = Neighbourhood({name: column.to_numpy(np.int64) for name, column in columns.items()}, bool)
    houses = targets.to_dict("records")
    starts, ends, direct = [], [], {}
    for h in houses:
        f, g = h["s_fraction"], h["h_fraction"]
        starts = [
            (h[f"s_v{e}"], part(share, h["s_weight_ms"]) if share else -wait_ms * (h[f"s_v{e}"] in signals), part(share, h["s_length_mm"]))
            for e, share, open_ in (("a", f, h["s_bwd"]), ("b", 1 - f, h["s_fwd"])) if open_ or not share
        ]
        for e, share, open_ in (("a", g, h["h_fwd"]), ("b", 1 - g, h["h_bwd"])):
            if open_ or not share:
                wait = wait_ms if share and h[f"h_{e}_signal"] else 0
                ends.append((h["house_id"], h[f"h_v{e}"], wait + part(share, h["h_weight_ms"]), part(share, h["h_length_mm"])))
        if (h["s_way_id"], h["s_pos"]) == (h["h_way_id"], h["h_pos"]) and (f == g or h["h_fwd" if g > f else "h_bwd"]):
            direct[h["house_id"]] = part(abs(g - f), h["h_weight_ms"]), part(abs(g - f), h["h_length_mm"]), []
    starts = [(at, *cost) for at, (_, *cost) in zip(streets.places(np.array([start[0] for start in starts], np.int64)).tolist(), starts)]
    ends = [(house, at, *cost) for at, (house, _, *cost) in zip(streets.places(np.array([end[1] for end in ends], np.int64)).tolist(), ends)]
    names = streets.vertices.tolist()
    found = {target: (weight, length, way and [names[v] for v in way]) for target, _, weight, length, way in streets.search(starts, ends)}
    rows = []
    for house in (h["house_id"] for h in houses):
        options = [way for way in (found.get(house), direct.get(house)) if way and way[0] is not None]
        weight, length, way = min(options, default=(None, None, None))
        rows.append((house, None if weight is None else max(weight, 0), length, bool(options) or house not in found, way if with_paths else None))
    return pd.DataFrame(rows, columns=["house_id", "weight_ms", "length_mm", "resolved", "path"])


def _block_of(tile: Column) -> Column:
    """The number of the block that holds a tile."""
    return _number(F.floor(_column(tile) / BLOCK), F.floor(_row(tile) / BLOCK))


def _blocks_round(*tiles: Column) -> Column:
    """The numbers of all blocks whose ring or inside holds one of the tiles."""
    def near(place: Column) -> list[Column]:
        return [F.floor((place + step) / BLOCK) for step in (-1, 1)]

    return F.array_distinct(F.array(*(_number(x, y) for tile in tiles for x in near(_column(tile)) for y in near(_row(tile)))))


def _search_block(key: tuple[pa.Scalar, ...], arcs: pa.Table, asked: pa.Table) -> pa.Table:
    """The stops of one block against their targets, on the streets of the block and its ring (``arcs``)."""
    left, low = _place(key[0].as_py())

    def inside(tile: int) -> bool:
        x, y = _place(tile)
        return -1 <= x - left * BLOCK <= BLOCK and -1 <= y - low * BLOCK <= BLOCK

    streets = Neighbourhood({c: arcs[c].to_numpy() for c in ("src", "dst", "weight", "length", "tile", "dst_tile")}, inside)
    asked = asked.set_column(asked.schema.get_field_index("vertex"), "vertex", pa.array(streets.places(asked["vertex"].to_numpy())))
    is_end, columns = asked["target"].is_valid(), ["source", "vertex", "weight", "length"]
    starts, ends = asked.filter(pc.invert(is_end)), asked.filter(is_end)
    spelt = bool(pc.any(starts["spelt"]).as_py())
    found = streets.search_all({c: starts[c].to_numpy() for c in columns}, {c: ends[c].to_numpy() for c in [*columns, "target"]}, spelt)
    made = [_block_rows(streets, *rows) for rows in found]
    return pa.concat_tables(made) if made else _table([])


def _block_rows(streets: Neighbourhood, source: np.ndarray, target: np.ndarray, vertex: np.ndarray, weight: np.ndarray, length: np.ndarray, ways: tuple | None) -> pa.Table:
    """What a search found, with the vertices at which each way enters a tile, from its start on."""
    is_open = vertex < 0
    names, tiles = (column[vertex] if len(column) else vertex for column in (streets.vertices, streets.tile))
    columns = [pa.array(source), pa.array(target), *(pa.array(column, mask=is_open) for column in (names, tiles, weight, length))]
    if ways is None:
        return pa.table([*columns, pa.nulls(len(source), _VIA)], names=_FOUND_COLS)
    order = np.lexsort((-ways[1], ways[0]))
    row, passed = ways[0][order], ways[2][order]
    entered = np.concatenate([[True], (row[1:] != row[:-1]) | (streets.tile[passed[1:]] != streets.tile[passed[:-1]])])[: len(row)]
    row, passed = row[entered], passed[entered]
    steps = pa.StructArray.from_arrays([streets.vertices[passed], streets.tile[passed]], fields=list(_VIA.value_type))
    offsets = pa.array(np.searchsorted(row, np.arange(len(source) + 1)).astype(np.int32), mask=np.append(is_open, False))
    return pa.table([*columns, pa.ListArray.from_arrays(offsets, steps).cast(_VIA)], names=_FOUND_COLS)


def _search(arcs: dict[int, list], starts: list, ends: list, bound: float) -> tuple[list, list]:
    """Cheapest ways from ``starts`` within one tile: to its ``ends``, and to vertices of other tiles."""
    best: dict[int, tuple] = {}
    heap = []
    for vertex, weight, length, via in starts:
        if vertex not in best or (weight, length) < best[vertex][:2]:
            best[vertex] = weight, length, (vertex, via)
            heapq.heappush(heap, (weight, length, vertex))
    outside = {}
    while heap:
        weight, length, vertex = heapq.heappop(heap)
        if weight > bound:
            break
        if (weight, length) != best[vertex][:2]:
            continue
        origin = best[vertex][2]
        for other, more, further, tile in arcs.get(vertex, ()):
            label = weight + more, length + further
            if other not in best or label < best[other][:2]:
                best[other] = *label, origin
                if tile is None:
                    heapq.heappush(heap, (*label, other))
                else:
                    outside[other] = tile
    found = []
    for target, vertex, weight, length in ends:
        if vertex in best:
            found.append((target, vertex, best[vertex][0] + weight, best[vertex][1] + length, best[vertex][2]))
    return found, [(vertex, tile, *best[vertex]) for vertex, tile in outside.items() if best[vertex][0] <= bound]


def _search_tile(key: tuple[pa.Scalar, ...], arcs: pa.Table, asked: pa.Table) -> pa.Table:
    """One tile's streets (``arcs``) against all labels and targets in it (``asked``)."""
    here = key[0].as_py()
    leading = defaultdict(list)
    columns = (arcs[c].to_pylist() for c in ("src", "dst", "weight", "length", "dst_tile"))
    for src, dst, weight, length, tile in zip(*columns):
        leading[src].append((dst, weight, length, None if tile == here else tile))
    starts, ends, bounds = defaultdict(list), defaultdict(list), {}
    columns = (asked[c].to_pylist() for c in ("source", "target", "vertex", "weight", "length", "bound", "via"))
    for source, target, vertex, weight, length, bound, via in zip(*columns):
        if target is None:
            starts[source].append((vertex, weight, length, via))
            bounds[source] = bound
        else:
            ends[source].append((target, vertex, weight, length))
    rows = []
    for source, labels in starts.items():
        found, outside = _search(leading, labels, ends[source], bounds[source])

        def steps(origin: tuple) -> list | None:
            start, via = origin
            return None if via is None else [*via, {"vertex": start, "tile": here}]

        rows += [(source, target, vertex, here, weight, length, steps(origin)) for target, vertex, weight, length, origin in found]
        rows += [(source, None, vertex, tile, weight, length, steps(origin)) for vertex, tile, weight, length, origin in outside]
    return _table(rows)


class _Search:
    """A search in progress: ``starts`` are the sources' first labels, ``ends`` each pair's ways into the target."""

    def __init__(self, arcs: DataFrame, starts: DataFrame, ends: DataFrame):
        self.arcs, self.ends = arcs, ends
        first = starts.join(ends.select("source").distinct(), "source", "left_semi")
        self.labels = cut_lineage(first.withColumn("bound", F.lit(math.inf)))
        self.seen, self.made = [self.labels], []

    def found(self) -> DataFrame:
        """The best way of each pair so far."""
        parts = [made.where(F.col("target").isNotNull()) for made in self.made]
        best = F.min(F.struct("weight", "length", "vertex", "tile", "via")).alias("best")
        return reduce(DataFrame.unionByName, parts).groupBy("source", "target").agg(best).select("source", "target", "best.*")

    def drop(self, pairs: DataFrame) -> None:
        """Stop looking for these pairs."""
        self.ends = cut_lineage(self.ends.join(pairs, ["source", "target"], "left_anti"))
        self._next(self.labels.drop("bound"))

    def _next(self, labels: DataFrame) -> None:
        """Keep labels that may lead to something better than what a source has for its targets."""
        wanted = self.ends.select("source", "target").distinct()
        reached = wanted.join(self.found().select("source", "target", "weight"), ["source", "target"], "left")
        bound = F.when(F.count("weight") == F.count("*"), F.max("weight").cast("double")).otherwise(math.inf)
        bounds = reached.groupBy("source").agg(bound.alias("bound"))
        self.labels = cut_lineage(labels.join(bounds, "source").where("weight <= bound"))

    def go_on(self) -> bool:
        """Search one tile further. False if no label is left, so that nothing can be added or bettered."""
        if self.labels.isEmpty():
            return False
        shares = self.labels.groupBy("tile").agg(F.ceil(F.count("*") / ASKED_PER_TASK).cast("int").alias("shares"))
        ends = self.ends.join(self.labels.select("source", "tile").distinct(), ["source", "tile"], "left_semi")
        asked = self.labels.unionByName(ends, allowMissingColumns=True).join(shares, "tile")
        asked = asked.withColumn("share", F.pmod(F.xxhash64("source"), "shares").cast("int")).drop("shares")
        arcs = self.arcs.join(shares, "tile").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
        made = arcs.groupBy("tile", "share").cogroup(asked.groupBy("tile", "share")).applyInArrow(_search_tile, _FOUND)
        self.made.append(cut_lineage(made))
        fresh = self.made[-1].where(F.col("target").isNull()).groupBy("source", "vertex", "tile").agg(F.min(F.struct("weight", "length", "via")).alias("best"))
        old = reduce(DataFrame.unionByName, (seen.select("source", "vertex", "weight", "length") for seen in self.seen))
        old = old.groupBy("source", "vertex").agg(F.min(F.struct("weight", "length")).alias("old"))
        better = F.col("old").isNull() | (F.struct("best.weight", "best.length") < F.col("old"))
        self._next(fresh.join(old, ["source", "vertex"], "left").where(better).select("source", "vertex", "tile", "best.*"))
        self.seen.append(self.labels)
        return True


def _nearby(arcs: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """The first pass: pairs with their best way, and those left open, without a vertex."""
    home = cut_lineage(starts.groupBy("source").agg(_block_of(F.min_by("tile", "vertex")).alias("block")))
    way = ["source", "vertex", "tile", "weight", "length"]
    asked = starts.select(*way, F.col("via").isNotNull().alias("spelt")).unionByName(ends.select("target", *way), allowMissingColumns=True)
    asked = cut_lineage(asked.join(home, "source"))
    shares = F.broadcast(cut_lineage(asked.groupBy("block").agg(F.ceil(F.count("*") / ASKED_PER_TASK).cast("int").alias("shares"))))
    asked = asked.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("source"), "shares").cast("int")).drop("shares")
    around = _blocks_round(F.col("tile"), F.col("dst_tile"))
    streets = arcs.select("src", "dst", "weight", "length", "tile", "dst_tile", F.explode(around).alias("block")).join(shares, "block")
    streets = streets.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    return cut_lineage(streets.groupBy("block", "share").cogroup(asked.groupBy("block", "share")).applyInArrow(_search_block, _FOUND))


def fastest(arcs: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """The cheapest way of every pair that has one: ``source``, ``target``, ``weight``, ``length``, ``via``.

    ``arcs`` has ``src``, ``dst``, ``weight``, ``length`` and the tiles ``tile`` and ``dst_tile``. ``starts``
    says at what cost each source gets onto the network (``source``, ``vertex``, ``tile``, ``weight``,
    ``length``, ``via``), and ``ends`` at what cost each pair's target is reached from a vertex. ``via`` lists
    the vertices at which tiles are entered and the last one; it stays null where it is null in ``starts``.
    """
    near = _nearby(arcs, starts, ends)
    last = F.array(F.struct("vertex", "tile"))
    routed = near.where("vertex is not null").select("source", "target", "weight", "length", F.concat("via", last).alias("via"))
    pending = cut_lineage(near.where("vertex is null").select("source", "target"))
    if pending.isEmpty():
        return routed
    return routed.unionByName(_far(arcs, starts, cut_lineage(ends.join(pending, ["source", "target"], "left_semi"))))


def _far(arcs: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """The same as ``fastest``, tile by tile."""
    ahead = _Search(arcs, starts, ends)
    rounds = 0
    while ahead.go_on():
        rounds += 1
        if rounds % PATIENCE:
            continue
        # A source that still has labels after all its targets were found only looks for better ways.
        missing = ahead.ends.join(ahead.found().select("source", "target"), ["source", "target"], "left_anti")
        if missing.isEmpty():
            continue
        missing = cut_lineage(missing)
        log.info("fastest: open pairs after %d rounds are searched backwards", rounds)
        back = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", "length", F.col("dst_tile").alias("tile"), F.col("tile").alias("dst_tile"))
        way = ["vertex", "tile", "weight", "length"]
        onto = missing.select(F.col("target").alias("source"), *way, F.lit(None).cast(f"array<{_STEP}>").alias("via")).distinct()
        into = starts.join(missing.select("source", "target").distinct(), "source").select(F.col("target").alias("source"), F.col("source").alias("target"), *way)
        backwards = _Search(back, onto, into)
        for _ in range(rounds):
            if not backwards.go_on():
                break
        alive = backwards.labels.select(F.col("source").alias("target")).distinct()
        reached = backwards.found().select(F.col("source").alias("target"), F.col("target").alias("source"))
        ahead.drop(cut_lineage(missing.select("source", "target").distinct().join(alive, "target", "left_anti").join(reached, ["source", "target"], "left_anti")))
    if not ahead.made:
        return ends.select("source", "target", "weight", "length", F.lit(None).cast(f"array<{_STEP}>").alias("via")).where("false")
    last = F.struct("vertex", "tile")
    return ahead.found().select("source", "target", "weight", "length", F.concat("via", F.array(last)).alias("via"))


def crossing_waits(net: Network, profile: FootProfile) -> DataFrame | None:
    """(vertex, wait) where each vertex costs the same in whatever direction it is passed; None if one doesn't.

    Turning back may have a price of its own: where all other turns cost the same, it makes no walk faster.
    """
    turns = turn_penalties(net, profile)
    if "via" not in turns.columns:
        return None
    same = [F.col(f"from_edge.{c}") == F.col(f"to_edge.{c}") for c in ("way_id", "pos", "forward")]
    price = F.when(~(same[0] & same[1] & ~same[2]), F.col("penalty_ms"))
    prices = turns.groupBy(F.col("via").alias("vertex")).agg(
        F.count(price).alias("priced"), F.min(price).alias("wait"), F.max(price).alias("most"), F.min("penalty_ms").alias("least")
    )
    fwd, bwd = (F.col(c).cast("long") for c in ("fwd", "bwd"))
    ends = F.array(*(F.struct(F.col(v).alias("vertex"), out.alias("out"), into.alias("into"), (fwd * bwd).alias("back")) for v, out, into in (("va", fwd, bwd), ("vb", bwd, fwd))))
    turnings = net.segments.select(F.explode(ends).alias("e")).select("e.*").groupBy("vertex").agg((F.sum("out") * F.sum("into") - F.sum("back")).alias("turnings"))
    passed = cut_lineage(turnings.join(prices, "vertex", "left"))
    # A turn that the rules leave out, or name twice, also makes a vertex differ by direction.
    if not passed.where("coalesce(priced, 0) != turnings or wait != most or least < 0").isEmpty():
        return None
    return cut_lineage(passed.where("wait > 0").select("vertex", F.col("wait").cast("long").alias("wait")))


def _with_waits(table: DataFrame, waits: DataFrame | None, profile: FootProfile, ends: dict[str, tuple[str, str]]) -> DataFrame:
    """Add the wait at the vertices of ``table``; ``ends`` gives each new column its vertex and signal columns."""
    for name, (vertex, signal) in ends.items():
        if waits is None:
            table = table.withColumn(name, F.when(F.col(signal), F.lit(int(profile.traffic_light_penalty_ms))).otherwise(0))
        else:
            found = waits.select(F.col("vertex").alias(vertex), F.col("wait").alias("_wait"))
            table = table.join(found, vertex, "left").withColumn(name, F.coalesce("_wait", F.lit(0))).drop("_wait")
    return table


def street_arcs(net: Network, profile: FootProfile = DEFAULT_PROFILE, waits: DataFrame | None = None) -> DataFrame:
    """The network's edges; leaving a vertex costs the wait there, by ``waits`` or else at signals."""
    return _with_waits(net.edges, waits, profile, {"wait": ("src", "src_signal")}).select(
        "src", "dst", (F.col("weight_ms") + F.col("wait")).alias("weight"), F.col("length_mm").alias("length"),
        tile_of(F.col("src_x"), F.col("src_y")).alias("tile"), tile_of(F.col("dst_x"), F.col("dst_y")).alias("dst_tile"),
        "src_node", "dst_node",
    )


def _ways(snaps: DataFrame, name: str, options: list[tuple]) -> DataFrame:
    """The ways onto or off the network that each snapped point has, from (condition, vertex, end, weight, length)."""
    made = [
        F.when(
            condition,
            F.struct(
                vertex.alias("vertex"), tile_of(F.col(f"{end}x"), F.col(f"{end}y")).alias("tile"),
                weight.cast("long").alias("weight"), length.cast("long").alias("length"),
            ),
        )
        for condition, vertex, end, weight, length in options
    ]
    return snaps.select(F.col(name), F.explode(F.filter(F.array(*made), lambda way: way.isNotNull())).alias("way")).select(name, "way.*")


def _street_ends(stops: DataFrame, houses: DataFrame, profile: FootProfile, waits: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Ways onto the streets from stops, and off them to houses, where vertices are nodes."""
    stops, houses = (_with_waits(t, waits, profile, {f"{e}_wait": (f"v{e}", f"{e}_signal") for e in "ab"}) for t in (stops, houses))
    f, nothing = F.col("fraction"), F.lit(0)
    wait = {end: F.col(f"{end}_wait") for end in "ab"}
    parts = {"a": f, "b": 1 - f}
    cost = {end: (_part(parts[end], F.col("weight_ms")), _part(parts[end], F.col("length_mm"))) for end in "ab"}
    # A walk that starts at a signal doesn't wait there, so its start takes the wait off again.
    starts = [(parts[e] == 0, F.col(f"v{e}"), e, -wait[e], nothing) for e in "ab"]
    starts += [((parts[e] > 0) & F.col(open_), F.col(f"v{e}"), e, *cost[e]) for e, open_ in (("a", "bwd"), ("b", "fwd"))]
    ends = [(parts[e] == 0, F.col(f"v{e}"), e, nothing, nothing) for e in "ab"]
    ends += [((parts[e] > 0) & F.col(open_), F.col(f"v{e}"), e, wait[e] + cost[e][0], cost[e][1]) for e, open_ in (("a", "fwd"), ("b", "bwd"))]
    return _ways(stops, "stop_id", starts), _ways(houses, "house_id", ends)


def _edge_id(edge: str) -> Column:
    return (F.col(f"{edge}.way_id") * F.lit(1 << 21) + F.col(f"{edge}.pos")) * 2 + F.col(f"{edge}.forward").cast("long")


def turn_graph(net: Network, stops: DataFrame, houses: DataFrame, profile: FootProfile) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Arcs, ways onto them and ways off them of the graph whose vertices are the network's edges.

    A vertex stands for having walked an edge to its end. An arc is a turn into another edge, at the turn's
    price by the profile's turn rules, and the walk along that edge.
    """
    edges = cut_lineage(net.edges.withColumn("edge", F.struct("way_id", "pos", "forward")).withColumn("id", _edge_id("edge")))
    turns = turn_penalties(net, profile).select(_edge_id("from_edge").alias("before"), _edge_id("to_edge").alias("id"), "penalty_ms")
    turns = cut_lineage(turns.join(edges, "id"))
    at, reached = tile_of(F.col("src_x"), F.col("src_y")), tile_of(F.col("dst_x"), F.col("dst_y"))
    arcs = turns.select(
        F.col("before").alias("src"), F.col("id").alias("dst"), (F.col("penalty_ms") + F.col("weight_ms")).alias("weight"), F.col("length_mm").alias("length"),
        at.alias("tile"), reached.alias("dst_tile"), "src_node", "dst_node",
    )

    def beside(points: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Points on a node with that vertex, and points within a segment for each of its open directions."""
        f = F.col("fraction")
        node = F.when(f == 0, F.col("va")).when(f == 1, F.col("vb"))
        directions = F.array(F.when(F.col("fwd"), F.struct(F.lit(True).alias("forward"), f.alias("done"))), F.when(F.col("bwd"), F.struct(F.lit(False).alias("forward"), (1 - f).alias("done"))))
        within = points.where(node.isNull()).select(name, "way_id", "pos", F.explode(F.filter(directions, lambda d: d.isNotNull())).alias("d"))
        within = within.withColumn("edge", F.struct("way_id", "pos", F.col("d.forward").alias("forward")))
        return points.select(name, node.alias("node")).where("node is not null"), within.select(name, _edge_id("edge").alias("id"), F.col("d.done").alias("done"))

    end, walked = edges.select("id", "src", "dst", "weight_ms", "length_mm", reached.alias("tile")), ["vertex", "tile", "weight", "length"]
    on_node, within = beside(stops, "stop_id")
    leaving = on_node.join(end.withColumnRenamed("src", "node"), "node").select("stop_id", F.col("id").alias("vertex"), "tile", F.col("weight_ms").alias("weight"), F.col("length_mm").alias("length"))
    going = within.join(end, "id").select("stop_id", F.col("id").alias("vertex"), "tile", _part(1 - F.col("done"), F.col("weight_ms")).alias("weight"), _part(1 - F.col("done"), F.col("length_mm")).alias("length"))
    on_node, within = beside(houses, "house_id")
    arriving = on_node.join(end.withColumnRenamed("dst", "node"), "node").select("house_id", F.col("id").alias("vertex"), "tile", F.lit(0).cast("long").alias("weight"), F.lit(0).cast("long").alias("length"))
    into = within.join(turns, "id").select(
        "house_id", F.col("before").alias("vertex"), at.alias("tile"),
        (F.col("penalty_ms") + _part(F.col("done"), F.col("weight_ms"))).alias("weight"), _part(F.col("done"), F.col("length_mm")).alias("length"),
    )
    return arcs, leaving.unionByName(going).select("stop_id", *walked), arriving.unionByName(into).select("house_id", *walked)


def _direct(both: DataFrame) -> DataFrame:
    """Walks that pass no node: along one segment, or from a node along a segment that begins there."""
    s, h, weight, length = F.col("s_fraction"), F.col("h_fraction"), F.col("h_weight_ms"), F.col("h_length_mm")
    node = {p: F.when(F.col(f"{p}_fraction") == 0, F.col(f"{p}_va")).when(F.col(f"{p}_fraction") == 1, F.col(f"{p}_vb")) for p in "sh"}
    same = (F.col("s_way_id") == F.col("h_way_id")) & (F.col("s_pos") == F.col("h_pos"))
    share = F.least(
        F.when(same & ((h == s) | ((h > s) & F.col("h_fwd")) | ((h < s) & F.col("h_bwd"))), F.abs(h - s)),
        F.when(node["s"] == node["h"], F.lit(0.0)),
        F.when((node["s"] == F.col("h_va")) & F.col("h_fwd"), h),
        F.when((node["s"] == F.col("h_vb")) & F.col("h_bwd"), 1 - h),
    )
    direct = both.select(F.col("stop_id").alias("source"), F.col("house_id").alias("target"), _part(share, weight).alias("weight"), _part(share, length).alias("length"))
    return direct.where("weight is not null")


def route_distances(
    net: Network,
    stop_snaps: DataFrame,
    house_snaps: DataFrame,
    pairs: DataFrame,
    profile: FootProfile = DEFAULT_PROFILE,
    components: DataFrame | None = None,
    with_paths: bool = False,
) -> DataFrame:
    """(stop_id, house_id, route_m, duration_s[, via]) for each pair whose ends both snapped.

    ``route_m`` and ``duration_s`` are null when no route exists. ``components`` ((vertex, component_id) of
    the network) lets unreachable pairs skip the search. A profile with a turn hook has its turn prices paid
    on the way. With ``with_paths``, ``via`` is what ``walked_nodes`` needs to spell out a route.
    """

    def beside(snaps: DataFrame, name: str, prefix: str) -> DataFrame:
        return snaps.select(name, *(F.col(c).alias(f"{prefix}{c}") for c in _SNAP_COLS))

    both = pairs.select("stop_id", "house_id").join(beside(stop_snaps, "stop_id", "s_"), "stop_id").join(beside(house_snaps, "house_id", "h_"), "house_id")
    if components is not None:
        for prefix in "sh":
            both = both.join(components.select(F.col("vertex").alias(f"{prefix}_va"), F.col("component_id").alias(f"{prefix}_piece")), f"{prefix}_va", "left")
        both = both.withColumn("joined", F.col("s_piece") == F.col("h_piece"))
    else:
        both = both.withColumn("joined", F.lit(True))
    both = cut_lineage(both)
    wanted = both.where("joined").select("stop_id", "house_id")
    waits = None if profile.turn_hook is None else crossing_waits(net, profile)
    if profile.turn_hook is None or waits is not None:
        arcs, (onto, off) = street_arcs(net, profile, waits), _street_ends(stop_snaps, house_snaps, profile, waits)
    else:
        arcs, onto, off = turn_graph(net, stop_snaps, house_snaps, profile)
    via = F.array().cast(f"array<{_STEP}>") if with_paths else F.lit(None).cast(f"array<{_STEP}>")
    starts = onto.withColumnRenamed("stop_id", "source").withColumn("via", via)
    ends = cut_lineage(off.join(wanted, "house_id").withColumnsRenamed({"stop_id": "source", "house_id": "target"}))
    routed = fastest(arcs, starts, ends)
    options = routed.unionByName(_direct(both.where("joined")).withColumn("via", via))
    best = options.groupBy("source", "target").agg(F.min(F.struct("weight", "length", "via")).alias("best"))
    best = best.withColumnsRenamed({"source": "stop_id", "target": "house_id"})
    seconds = F.greatest(F.col("best.weight"), F.lit(0)) / F.lit(1000.0)
    out = both.select("stop_id", "house_id").join(best, ["stop_id", "house_id"], "left")
    columns = ["stop_id", "house_id", (F.col("best.length") / F.lit(1000.0)).alias("route_m"), seconds.alias("duration_s")]
    return out.select(*columns, *([F.col("best.via").alias("via")] if with_paths else []))


def _walk_legs(key: tuple[pa.Scalar, ...], arcs: pa.Table, legs: pa.Table) -> pa.Table:
    """The nodes of each leg, a walk from one vertex to another that only its end may take out of the tile."""
    here = key[0].as_py()
    leading, node = defaultdict(list), {}
    for arc in arcs.to_pylist():
        leading[arc["src"]].append((arc["dst"], arc["weight"], arc["length"], arc["dst_tile"] == here))
        node[arc["src"]], node[arc["dst"]] = arc["src_node"], arc["dst_node"]
    nodes = []
    for start, end in zip(legs["vertex"].to_pylist(), legs["next"].to_pylist()):
        best, before, heap = {start: (0, 0)}, {}, [(0, 0, start)]
        while heap:
            weight, length, vertex = heapq.heappop(heap)
            if vertex == end:
                break
            if (weight, length) != best[vertex]:
                continue
            for other, more, further, inside in leading[vertex]:
                label = weight + more, length + further
                if (inside or other == end) and label < best.get(other, (math.inf,)):
                    best[other], before[other] = label, vertex
                    heapq.heappush(heap, (*label, other))
        walk = [end]
        while walk[-1] != start:
            walk.append(before[walk[-1]])
        nodes.append([node.get(vertex, vertex) for vertex in reversed(walk)])
    return legs.select(["stop_id", "house_id", "leg"]).append_column("nodes", pa.array(nodes, pa.list_(pa.int64())))


def walked_nodes(net: Network, routes: DataFrame, profile: FootProfile = DEFAULT_PROFILE) -> DataFrame:
    """Spell out chosen routes (``stop_id``, ``house_id``, ``via``) as the nodes they pass, in ``path``.

    Each tile's part of a route is walked again by itself. A route along a single segment passes no node. For
    routes searched without turn rules.
    """
    steps = routes.select("stop_id", "house_id", F.posexplode("via").alias("leg", "at"), F.col("via").alias("all"))
    legs = steps.where(F.col("leg") < F.size("all") - 1).select(
        "stop_id", "house_id", "leg", "at.*", F.element_at("all", F.col("leg") + 2).getField("vertex").alias("next")
    )
    legs = cut_lineage(legs)
    arcs = street_arcs(net, profile).join(legs.select("tile").distinct(), "tile", "left_semi")
    kinds = {field.name: field.dataType.simpleString() for field in legs.schema}
    schema = f"stop_id {kinds['stop_id']}, house_id {kinds['house_id']}, leg int, nodes array<bigint>"
    walked = arcs.groupBy("tile").cogroup(legs.groupBy("tile")).applyInArrow(_walk_legs, schema)
    parts = F.transform(F.array_sort(F.collect_list(F.struct("leg", "nodes"))), lambda part: part["nodes"])
    # Each part begins where the one before ends.
    joined = F.concat(F.slice(parts[0], 1, 1), F.flatten(F.transform(parts, lambda nodes: F.slice(nodes, 2, F.greatest(F.size(nodes) - 1, F.lit(0))))))
    paths = walked.groupBy("stop_id", "house_id").agg(joined.alias("path"))
    return routes.drop("via").join(paths, ["stop_id", "house_id"], "left").withColumn("path", F.coalesce("path", F.array().cast("array<bigint>")))
