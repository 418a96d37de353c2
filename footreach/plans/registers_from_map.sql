-- Buildings at the middle of their extent, and bus and tram stops, from the current map objects.
WITH cur_nodes AS (
  SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), cur_rels AS (
  SELECT * FROM osm_relations QUALIFY row_number() OVER (PARTITION BY relation_id ORDER BY version DESC) = 1
), house_rels AS (
  SELECT * FROM cur_rels WHERE map_contains(tags, 'building') AND tags['building'] <> 'no' AND tags['type'] = 'multipolygon'
), outer_ways AS (
  SELECT relation_id, m.ref AS way_id
  FROM (SELECT relation_id, unnest(members) AS m FROM house_rels) WHERE m.type = 'way' AND m.role = 'outer'
), house_ways AS (
  SELECT * FROM cur_ways
  WHERE map_contains(tags, 'building') AND tags['building'] <> 'no' AND way_id NOT IN (SELECT way_id FROM outer_ways)
), corners AS (
  SELECT 'way' AS osm_type, way_id AS osm_id, unnest(node_ids) AS node_id FROM house_ways
  UNION ALL
  SELECT 'relation', relation_id, unnest(node_ids) FROM outer_ways JOIN cur_ways USING (way_id)
), middles AS (
  SELECT osm_type, osm_id, (min(lon) + max(lon)) / 2 AS lon, (min(lat) + max(lat)) / 2 AS lat
  FROM corners JOIN cur_nodes USING (node_id) GROUP BY ALL
)
SELECT 'house' AS kind, osm_type, osm_id, lon, lat, coalesce(w.tags, r.tags) AS tags
FROM middles
LEFT JOIN house_ways w ON osm_type = 'way' AND osm_id = w.way_id
LEFT JOIN house_rels r ON osm_type = 'relation' AND osm_id = r.relation_id
UNION ALL
SELECT 'stop', 'node', node_id, lon, lat, tags FROM cur_nodes
WHERE tags['highway'] = 'bus_stop' OR tags['railway'] = 'tram_stop'
