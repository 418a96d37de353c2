-- Per current way with a segment: highway value, segment count, summed length.
WITH cur_nodes AS (
  SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), pairs AS (
  SELECT way_id, CAST(i - 1 AS INTEGER) AS pos, node_ids[i] AS a, node_ids[i + 1] AS b
  FROM (SELECT way_id, node_ids, unnest(range(1, len(node_ids))) AS i FROM cur_ways WHERE len(node_ids) >= 2)
), segs AS (
  SELECT p.way_id, p.pos, p.a, p.b,
         CASE WHEN p.a = p.b THEN 0.0 ELSE
           2 * 6371008.8 * asin(sqrt(least(1.0,
             pow(sin(radians(nb.lat - na.lat) / 2), 2)
             + cos(radians(na.lat)) * cos(radians(nb.lat)) * pow(sin(radians(nb.lon - na.lon) / 2), 2))))
         END AS length_m
  FROM pairs p JOIN cur_nodes na ON na.node_id = p.a JOIN cur_nodes nb ON nb.node_id = p.b
)
SELECT s.way_id, w.tags['highway'] AS highway, CAST(count(*) AS INTEGER) AS n_segments, sum(s.length_m) AS length_m
FROM segs s JOIN cur_ways w USING (way_id)
GROUP BY s.way_id, w.tags['highway']
