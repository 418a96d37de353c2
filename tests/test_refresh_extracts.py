"""Refreshed area extracts against full builds of the map before and after a date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footreach.operators import osm
from footreach.plans import common, extract


def built(spark, base, keep):
    tables = [t.where(keep) for t in common.raw_osm(spark, base)]
    ex = osm.current_extract(*tables)
    ids = osm.area_objects(ex, common.areas(spark, base).select("area_id", "rings"))
    return by_object(osm.object_rows(ex).join(ids, ["kind", "id"]))


def by_object(rows):
    def plain(r):
        return r.lon, r.lat, r.node_ids, r.members, r.version, sorted((r.tags or {}).items())

    return {(r.area_id, r.kind, r.id): plain(r) for r in rows.collect()}


@pytest.mark.parametrize("folder, since", [("sf0.001", "2026-01-01 00:00:00 UTC"), ("odd", "2025-01-01 00:00:00 UTC"), ("sf0.001", "2999-01-01 00:00:00 UTC")])
def test_refresh(spark, data_dir, folder, since):
    base = str(data_dir / folder)
    moment = F.lit(since).cast("timestamp")
    old, new = built(spark, base, F.col("ts") < moment), built(spark, base, F.lit(True))
    found = {(r.area_id, r.kind, r.id): (r.change, r.old_version, r.new_version) for r in extract.refresh_extracts(spark, base, since).collect()}
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            want[key] = ("added" if a is None else "removed" if b is None else "changed", a and a[4], b and b[4])
    assert found == want
    assert by_object(extract.stored_extracts(spark)) == new
    editions = spark.read.parquet(f"{extract.output_root(spark)}/stored_extracts/areas")
    last = editions.groupBy("area_id").agg(F.max("edition").alias("edition"))
    first = last.agg(F.min("edition")).first()[0]
    replaced = {r.area_id for r in last.where(F.col("edition") > first).collect()}
    changed = {area for area, _, _ in want}
    assert replaced == changed or changed == {r.area_id for r in last.collect()}
