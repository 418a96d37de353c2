"""Column expressions shared by the operators: projection, lengths, polygons, tags."""

from footreach.functions.geo import (
    DEFAULT_ALBERS,
    EARTH_RADIUS_M,
    AlbersParams,
    albers_lonlat,
    albers_xy,
    circle_ring,
    haversine_m,
    invalid_point_reason,
    normalize_crs,
    round_half_away,
    valid_point,
    with_albers,
)
from footreach.functions.tags import first_present, has_any_key, has_tag, literal_map, tag, tag_in

__all__ = [
    "DEFAULT_ALBERS",
    "EARTH_RADIUS_M",
    "AlbersParams",
    "albers_lonlat",
    "albers_xy",
    "circle_ring",
    "first_present",
    "has_any_key",
    "has_tag",
    "haversine_m",
    "invalid_point_reason",
    "literal_map",
    "normalize_crs",
    "round_half_away",
    "tag",
    "tag_in",
    "valid_point",
    "with_albers",
]
