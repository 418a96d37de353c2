"""The pedestrian profile: which ways and nodes are walkable, in which direction, how fast.

The profile is data (a frozen dataclass); the rules are Column expressions
evaluated in one projection over the ways and one over the nodes, so the whole
profile runs inside whole-stage codegen with no Python in the executors.
Custom profiles swap the values or add ``DataFrame -> DataFrame`` hooks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.functions.tags import first_present, has_any_key, literal_map, tag, tag_in

Hook = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FootProfile:
    """Walking profile values. Speeds are km/h, penalties milliseconds."""

    walking_speed: float = 5.0
    # Keys a way needs at least one of to be considered at all.
    way_keys: tuple[str, ...] = (
        "highway", "bridge", "route", "leisure", "man_made", "railway", "platform", "amenity", "public_transport",
    )
    # Node barrier values that block when no access tag decides.
    barrier_blacklist: tuple[str, ...] = ("yes", "wall", "fence")
    # Access values that close a way or node.
    access_blacklist: tuple[str, ...] = ("no", "agricultural", "forestry", "private", "delivery")
    # Access keys in order of precedence.
    access_keys: tuple[str, ...] = ("foot", "access")
    # Values of oneway:foot that close the backward or forward direction.
    oneway_forward_values: tuple[str, ...] = ("yes", "1", "true")
    oneway_reverse_values: tuple[str, ...] = ("-1",)
    # highway=* walking speeds.
    highway_speeds: dict[str, float] = field(
        default_factory=lambda: {
            "primary": 5.0, "primary_link": 5.0, "secondary": 5.0, "secondary_link": 5.0,
            "tertiary": 5.0, "tertiary_link": 5.0, "unclassified": 5.0, "residential": 5.0,
            "road": 5.0, "living_street": 5.0, "service": 5.0, "track": 5.0, "path": 5.0,
            "steps": 2.5, "pedestrian": 5.0, "footway": 5.0, "pier": 5.0,
        }
    )
    # Other key=value pairs walked at the given speed, as (key, value, speed).
    other_speeds: tuple[tuple[str, str, float], ...] = (
        ("railway", "platform", 5.0),
        ("amenity", "parking", 5.0),
        ("amenity", "parking_entrance", 5.0),
        ("man_made", "pier", 5.0),
        ("leisure", "track", 5.0),
    )
    ferry_speed: float = 5.0
    # Surface values and the speed they cap at.
    surface_speeds: dict[str, float] = field(
        default_factory=lambda: {
            "fine_gravel": 4.25, "gravel": 4.25, "pebblestone": 4.25, "mud": 3.75, "sand": 3.75,
        }
    )
    # Cost rates per highway class, used only when ``use_comfort_rates`` is on.
    comfort_rates: dict[str, float] = field(
        default_factory=lambda: {
            "path": 1.05, "track": 1.1, "service": 1.2,
            "cycleway": 2.0, "living_street": 2.0, "steps": 2.0,
            "residential": 2.5, "road": 2.5, "secondary": 2.5, "secondary_link": 2.5,
            "tertiary": 2.5, "tertiary_link": 2.5, "unclassified": 2.5,
            "primary": 4.0, "primary_link": 4.0, "trunk": 4.0, "trunk_link": 4.0,
            "motorway": 6.0, "motorway_link": 6.0,
        }
    )
    use_comfort_rates: bool = False
    traffic_light_penalty_ms: int = 2000
    u_turn_penalty_ms: int = 2000
    way_hook: Hook | None = None
    node_hook: Hook | None = None
    turn_hook: Hook | None = None

    def __hash__(self) -> int:
        return id(self)


DEFAULT_PROFILE = FootProfile()


def prefilter_ways(ways: DataFrame, profile: FootProfile = DEFAULT_PROFILE) -> DataFrame:
    """Ways carrying at least one key the profile can use (exact key match)."""
    return ways.where(has_any_key(profile.way_keys))


def drop_blocked_ways(ways: DataFrame, profile: FootProfile = DEFAULT_PROFILE) -> DataFrame:
    """Prefiltered ways minus those tagged ``impassable=yes`` or ``status=impassable``."""
    blocked = tag_in("impassable", ["yes"]) | tag_in("status", ["impassable"])
    return prefilter_ways(ways, profile).where(~blocked)


def _duration_seconds(v: Column) -> Column:
    """Seconds of an ``H:MM`` or ``H:MM:SS`` duration; null if it does not parse or is too long for an int."""

    def part(pattern: str) -> Column:
        return F.regexp_extract(v, pattern, 1).try_cast("long")

    rest = part(r"^\d+:(\d{2})") * 60 + F.coalesce(part(r"^\d+:\d{2}:(\d{2})$"), F.lit(0))
    seconds = F.try_add(F.try_multiply(part(r"^(\d+):"), F.lit(3600)), rest)
    return F.when(v.rlike(r"^\d+:\d{2}(:\d{2})?$"), seconds.try_cast("int"))


def profile_ways(ways: DataFrame, profile: FootProfile = DEFAULT_PROFILE) -> DataFrame:
    """All per-way profile attributes of the profile ways, in one projection.

    Adds ``access_fwd``, ``access_bwd``, ``fwd_open``, ``bwd_open``, ``dir_fwd``,
    ``dir_bwd``, ``mode``, ``duration_s``, ``base_speed_kmh``, ``speed_kmh``,
    ``snappable``, ``weight_per_m``, ``rated``, ``name``, ``ref``,
    ``is_roundabout``, ``highway``. ``speed_kmh`` is null for ways that get no
    speed; those are not walkable.
    """
    p = profile
    deny = list(p.access_blacklist)
    fwd_keys = [k for base in p.access_keys for k in (f"{base}:forward", base)]
    bwd_keys = [k for base in p.access_keys for k in (f"{base}:backward", base)]
    acc_f = first_present(fwd_keys)
    acc_b = first_present(bwd_keys)
    fwd_open = ~F.coalesce(acc_f.isin(deny), F.lit(False))
    bwd_open = ~F.coalesce(acc_b.isin(deny), F.lit(False))
    oneway = tag("oneway:foot")
    dir_fwd = ~F.coalesce(oneway.isin(list(p.oneway_reverse_values)), F.lit(False))
    dir_bwd = ~F.coalesce(oneway.isin(list(p.oneway_forward_values)), F.lit(False))
    is_ferry = tag_in("route", ["ferry"])
    highway = tag("highway")
    speed_rules = F.when(is_ferry, F.lit(p.ferry_speed))
    speed_rules = speed_rules.when(
        F.coalesce(highway.isin(list(p.highway_speeds)), F.lit(False)),
        F.try_element_at(literal_map(p.highway_speeds), highway),
    )
    for k, v, s in p.other_speeds:
        speed_rules = speed_rules.when(tag_in(k, [v]), F.lit(s))
    base = speed_rules.when(acc_f.isNotNull() & fwd_open, F.lit(p.walking_speed))
    surface = tag("surface")
    cap = F.when(
        F.coalesce(surface.isin(list(p.surface_speeds)), F.lit(False)),
        F.try_element_at(literal_map(p.surface_speeds), surface),
    )
    speed = F.least(F.col("base_speed_kmh"), F.coalesce(cap, F.col("base_speed_kmh")))
    rate = F.when(
        F.coalesce(highway.isin(list(p.comfort_rates)), F.lit(False)),
        F.try_element_at(literal_map(p.comfort_rates), highway),
    )
    out = drop_blocked_ways(ways, profile).select(
        "*",
        acc_f.alias("access_fwd"),
        acc_b.alias("access_bwd"),
        fwd_open.alias("fwd_open"),
        bwd_open.alias("bwd_open"),
        dir_fwd.alias("dir_fwd"),
        dir_bwd.alias("dir_bwd"),
        F.when(is_ferry, F.lit("ferry")).otherwise(F.lit("walking")).alias("mode"),
        F.when(is_ferry, _duration_seconds(tag("duration"))).alias("duration_s"),
        base.alias("base_speed_kmh"),
        highway.alias("highway"),
        tag("name").alias("name"),
        tag("ref").alias("ref"),
        tag_in("junction", ["roundabout"]).alias("is_roundabout"),
        rate.alias("_rate"),
    )
    out = out.withColumn("speed_kmh", speed)
    plain_weight = F.lit(3.6) / F.col("speed_kmh")
    use_rate = F.lit(p.use_comfort_rates) & F.col("_rate").isNotNull()
    out = out.withColumns(
        {
            "snappable": F.col("mode") == "walking",
            "weight_per_m": F.when(use_rate, F.col("_rate")).otherwise(plain_weight),
            "rated": use_rate,
        }
    ).drop("_rate")
    if p.way_hook is not None:
        out = p.way_hook(out)
    return out


def walkable_ways(ways: DataFrame, profile: FootProfile = DEFAULT_PROFILE) -> DataFrame:
    """Profile ways that get a speed, with their walkable directions ``fwd`` and ``bwd``."""
    return (
        profile_ways(ways, profile)
        .where(F.col("speed_kmh").isNotNull())
        .withColumns(
            {
                "fwd": F.col("dir_fwd") & F.col("fwd_open"),
                "bwd": F.col("dir_bwd") & F.col("bwd_open"),
            }
        )
    )


def profile_nodes(nodes: DataFrame, profile: FootProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per node with tags: ``is_barrier`` and ``has_signal``.

    With an access value (first of the access keys present) a node blocks only
    if that value is denied; without one it blocks when ``barrier`` is listed
    and ``bollard`` is not ``rising``. A node hook also sees ``tags``.
    """
    p = profile
    access = first_present(list(p.access_keys))
    by_type = tag_in("barrier", list(p.barrier_blacklist)) & ~tag_in("bollard", ["rising"])
    is_barrier = F.when(access.isNotNull(), access.isin(list(p.access_blacklist))).otherwise(by_type)
    out = nodes.where(F.size("tags") > 0).select(
        "node_id",
        "tags",
        is_barrier.alias("is_barrier"),
        tag_in("highway", ["traffic_signals"]).alias("has_signal"),
    )
    if p.node_hook is not None:
        out = p.node_hook(out)
    return out.select("node_id", "is_barrier", "has_signal")
