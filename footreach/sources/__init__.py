"""Input and output tables: fixed-schema readers and partitioned writers."""

from footreach.sources.readers import (
    conform,
    read_areas,
    read_areas_geojson,
    read_features,
    read_houses,
    read_osm,
    read_responses,
    read_stops,
    read_table,
    table_path,
)
from footreach.sources.writers import write_features, write_lines_geojson, write_table

__all__ = [
    "conform",
    "read_areas",
    "read_areas_geojson",
    "read_features",
    "read_houses",
    "read_osm",
    "read_responses",
    "read_stops",
    "read_table",
    "table_path",
    "write_features",
    "write_lines_geojson",
    "write_table",
]
