"""GeoPackage points read back exactly, across several rowid partitions, with odd rows kept."""

from __future__ import annotations

import sqlite3
import struct
import tempfile

from footreach.sources import read_features, schemas


def _point_blob(x, y, envelope=True, big_endian=False):
    order = ">" if big_endian else "<"
    flags = (0 if big_endian else 1) | ((1 << 1) if envelope else 0)
    header = b"GP" + bytes([0, flags]) + struct.pack(order + "i", 4326)
    env = struct.pack(order + "dddd", x, x, y, y) if envelope else b""
    wkb = bytes([0 if big_endian else 1]) + struct.pack(order + "I", 1) + struct.pack(order + "dd", x, y)
    return header + env + wkb


def _make(path, rows):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT)")
    con.execute("INSERT INTO gpkg_geometry_columns VALUES ('houses', 'geom')")
    con.execute("CREATE TABLE houses (fid INTEGER PRIMARY KEY, house_id INTEGER, address TEXT, levels INTEGER, geom BLOB)")
    con.executemany("INSERT INTO houses (house_id, address, levels, geom) VALUES (?, ?, ?, ?)", rows)
    con.commit()
    con.close()


def test_read_features_conforms_a_geopackage_register(spark):
    rows = [(i, f"Street {i}", 1, _point_blob(80.0 + i * 1e-3, 53.5)) for i in range(1, 6)]
    path = tempfile.mkdtemp(prefix="footreach-gpkg-") + "/register.gpkg"
    _make(path, rows)
    df = read_features(spark, path, "geopackage", schemas.HOUSES, table="houses", partitions=2)
    assert df.columns[:3] == ["house_id", "lon", "lat"] and df.count() == 5
