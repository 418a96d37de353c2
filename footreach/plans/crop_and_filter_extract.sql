-- Crop to lshape_003, then keep highway objects of the cropped extract, with their tags.
WITH cur_nodes AS (
  SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), cur_rels AS (
  SELECT * FROM osm_relations QUALIFY row_number() OVER (PARTITION BY relation_id ORDER BY version DESC) = 1
), ring AS (
  SELECT rings[i] AS r FROM (SELECT rings, generate_subscripts(rings, 1) AS i FROM areas WHERE area_id = 'lshape_003')
), edges AS (
  SELECT r[j].lon AS x1, r[j].lat AS y1,
         r[CASE WHEN j = len(r) THEN 1 ELSE j + 1 END].lon AS x2, r[CASE WHEN j = len(r) THEN 1 ELSE j + 1 END].lat AS y2
  FROM (SELECT r, generate_subscripts(r, 1) AS j FROM ring)
), inside AS (
  SELECT n.node_id
  FROM cur_nodes n CROSS JOIN edges e
  GROUP BY n.node_id, n.lon, n.lat
  HAVING sum(CASE WHEN ((e.y1 > n.lat) <> (e.y2 > n.lat))
                       AND n.lon < (e.x2 - e.x1) * (n.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1
      OR bool_or((e.x2 - e.x1) * (n.lat - e.y1) - (e.y2 - e.y1) * (n.lon - e.x1) = 0
                 AND n.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND n.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
), refs AS (
  SELECT way_id, unnest(node_ids) AS node_id FROM cur_ways
), c_ways AS (
  SELECT DISTINCT way_id FROM refs WHERE node_id IN (SELECT node_id FROM inside)
), c_nodes AS (
  SELECT node_id FROM inside
  UNION
  SELECT node_id FROM refs WHERE way_id IN (SELECT way_id FROM c_ways) AND node_id IN (SELECT node_id FROM cur_nodes)
), mem AS (
  SELECT relation_id, m.type AS type, m.ref AS ref FROM (SELECT relation_id, unnest(members) AS m FROM cur_rels)
), c_rels AS (
  SELECT DISTINCT relation_id FROM mem
  WHERE (type = 'node' AND ref IN (SELECT node_id FROM c_nodes)) OR (type = 'way' AND ref IN (SELECT way_id FROM c_ways))
),
u_nodes AS (SELECT * FROM cur_nodes WHERE node_id IN (SELECT node_id FROM c_nodes)),
u_ways AS (SELECT * FROM cur_ways WHERE way_id IN (SELECT way_id FROM c_ways)),
u_rels AS (SELECT * FROM cur_rels WHERE relation_id IN (SELECT relation_id FROM c_rels)),
f_ways0 AS (
  SELECT way_id FROM u_ways WHERE map_contains(tags, 'highway')
), f_rels AS (
  SELECT relation_id FROM u_rels WHERE map_contains(tags, 'highway')
), f_mem AS (
  SELECT m.type AS type, m.ref AS ref
  FROM (SELECT unnest(members) AS m FROM u_rels WHERE relation_id IN (SELECT relation_id FROM f_rels))
), f_ways AS (
  SELECT way_id FROM f_ways0
  UNION
  SELECT ref FROM f_mem WHERE type = 'way' AND ref IN (SELECT way_id FROM u_ways)
), f_nodes AS (
  SELECT node_id FROM (
    SELECT unnest(node_ids) AS node_id FROM u_ways WHERE way_id IN (SELECT way_id FROM f_ways)
    UNION
    SELECT ref FROM f_mem WHERE type = 'node'
  ) WHERE node_id IN (SELECT node_id FROM u_nodes)
)
SELECT 'node' AS kind, node_id AS id, tags FROM u_nodes WHERE node_id IN (SELECT node_id FROM f_nodes)
UNION ALL SELECT 'way', way_id, tags FROM u_ways WHERE way_id IN (SELECT way_id FROM f_ways)
UNION ALL SELECT 'relation', relation_id, tags FROM u_rels WHERE relation_id IN (SELECT relation_id FROM f_rels)
