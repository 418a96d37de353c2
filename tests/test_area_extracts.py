"""Complete extracts per area, and houses on street islands."""

from __future__ import annotations

from pyspark.sql import functions as F

from footreach.operators import osm
from footreach.plans import common, extract, walking
from footreach.sources import schemas
from tests.test_routing_cases import Map, deg, line_way, points


def test_area_extracts_hold_what_single_crops_leave(spark, data_dir):
    base = str(data_dir / "sf0.001")
    made = extract.area_extracts(spark, base)
    one = osm.object_list(extract.cropped_filtered_extract(spark, base)).collect()
    rows = made.where(F.col("area_id") == extract.DEFAULT_AREA).collect()
    assert sorted((r.kind, r.id) for r in rows) == sorted(map(tuple, one))
    assert all((r.lon is None) == (r.kind != "node") and (r.node_ids is None) == (r.kind != "way") for r in rows)
    newest = common.published(spark, "area_extracts", made.schema)
    assert newest.count() == made.count()
    common.publish(made.limit(0), "area_extracts", ("area_id",))
    assert common.published(spark, "area_extracts", made.schema).count() == 0
    assert common.published(spark, "never_written", made.schema) is None


def test_houses_on_an_island(spark):
    m = Map()
    line_way(m, 0, 300, 50)
    line_way(m, 5_000, 5_100, 50)
    houses = points(spark, "house_id", [(100.0, 10.0), (5_040.0, 20.0), (9_000.0, 0.0)])
    net = walking.walking_network(m.extract(spark))
    found = walking.houses_on_islands(houses, points(spark, "stop_id", [(0.0, 5.0)]), net).collect()
    assert sorted((r.house_id, r.n_segments) for r in found) == [(2, 2), (3, 2)]
    assert walking.houses_on_islands(houses, points(spark, "stop_id", [(0.0, 5.0), (5_000.0, 0.0)]), net).count() == 0


def test_relation_keeps_a_node_beyond_the_area(spark):
    """A way that touches the area brings its far node, and with it the node's relation. No task keeps all steps' tables."""
    m = Map()
    m.way([(0, 0), (100, 0), (5_000, 0)])
    m.way([(7_000, 0), (7_100, 0)])
    ex = m.extract(spark)
    edit = ex.ways.drop("way_id", "node_ids", "tags").first()
    far, apart = m.nodes[5_000, 0], m.nodes[7_000, 0]
    relations = [(i, [{"type": "node", "ref": node, "role": ""}], {"highway": "stop"}, *edit) for i, node in ((7, far), (8, apart))]
    ex = ex._replace(relations=spark.createDataFrame(relations, ex.relations.schema))
    corners = [deg(x, y) for x, y in ((-50, -50), (200, -50), (200, 50), (-50, 50), (-50, -50))]
    areas = spark.createDataFrame([("a", [corners])], schemas.AREAS)
    made = osm.area_objects(ex, areas)
    want = [("a", "node", n) for n in m.ways[0][1]] + [("a", "relation", 7), ("a", "way", m.ways[0][0])]
    assert sorted(map(tuple, made.collect())) == sorted(want)
    assert made._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") <= 6
