-- Nodes, segments and length of each highway component.
WITH RECURSIVE cur_nodes AS (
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
), hsegs AS (
  SELECT s.* FROM segs s JOIN cur_ways w USING (way_id) WHERE map_contains(w.tags, 'highway')
), hedges AS (
  SELECT a, b FROM hsegs WHERE a <> b UNION SELECT b, a FROM hsegs WHERE a <> b
), hverts AS (
  SELECT a AS node_id FROM hsegs UNION SELECT b FROM hsegs
), walk AS (
  SELECT node_id AS node, node_id AS label FROM hverts
  UNION
  SELECT e.b, w.label FROM walk w JOIN hedges e ON e.a = w.node
), comps AS (
  SELECT node AS node_id, min(label) AS component_id FROM walk GROUP BY node
)
SELECT c.component_id, c.n_nodes, coalesce(s.n_segments, 0) AS n_segments, coalesce(s.length_m, 0.0) AS length_m
FROM (SELECT component_id, count(*) AS n_nodes FROM comps GROUP BY component_id) c
LEFT JOIN (
  SELECT k.component_id, count(*) AS n_segments, sum(h.length_m) AS length_m
  FROM hsegs h JOIN comps k ON k.node_id = h.a GROUP BY k.component_id
) s USING (component_id)
