"""Inputs in the layouts that users have: a log in one file or many, one GeoJSON feature, a map without streets."""

from __future__ import annotations

import json
import shutil

from pyspark.sql import functions as F

from footreach.operators.osm import latest_nodes
from footreach.operators.responses import is_json
from footreach.plans.responses import distance_from_responses
from footreach.sources.readers import read_areas_geojson
from footreach.streaming.responses_stream import stream_distance_from_responses


def test_stream_reads_a_file_and_a_folder_of_files(spark, data_dir, tmp_path):
    source = data_dir / "sf0.001"
    want = {r["house_id"]: r["min_distance"] for r in distance_from_responses(spark, str(source)).collect()}
    assert any(v != float("inf") for v in want.values())
    for layout in ("file", "folder"):
        base = tmp_path / layout
        base.mkdir()
        shutil.copy(source / "houses.parquet", base / "houses.parquet")
        if layout == "file":
            shutil.copy(source / "router_responses.parquet", base / "router_responses.parquet")
        else:
            log = spark.read.parquet(str(source / "router_responses.parquet"))
            log.repartitionByRange(2, "logged_at").write.parquet(str(base / "router_responses.parquet"))
        got = {r["house_id"]: r["min_distance"] for r in stream_distance_from_responses(spark, str(base)).collect()}
        assert got == want, layout


def test_single_feature(spark, tmp_path):
    ring = [[80.0, 55.0], [81.0, 55.0], [81.0, 56.0], [80.0, 55.0]]
    feature = {"type": "Feature", "id": "a", "properties": {"name": "one"}, "geometry": {"type": "Polygon", "coordinates": [ring]}}
    (tmp_path / "one.geojson").write_text(json.dumps(feature))
    rows = read_areas_geojson(spark, str(tmp_path / "one.geojson")).collect()
    assert [(r["area_id"], r["name"], len(r["rings"][0])) for r in rows] == [("a", "one", 4)]


def test_unused_map_columns_are_not_read(spark, data_dir):
    nodes = spark.read.parquet(str(data_dir / "sf0.001" / "osm_nodes.parquet"))
    plan = latest_nodes(nodes).select("node_id", "lon")._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "lon" in schema and "changeset" not in schema and "tags" not in schema


def test_what_counts_as_json(spark):
    # Answers made up for the test.
    texts = {
        '{"code": "Ok", "code": "Ok"}': True, '{"a": {"b": 1, "b": "it\'s"}}': True, "[]": True, "null": True,
        "": False, None: False, '{"a": 1': False, '{"a": 1} x': False, '{"a": 1, "a": 2}, {"a": 3}': False, "{'a': 1}": False, "<html>": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "body string").select("body", is_json(F.col("body")).alias("ok")).collect()
    assert {r.body: r.ok for r in rows} == texts
