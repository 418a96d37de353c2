-- Ways and relations with the highway key, plus the existing objects they refer to.
WITH cur_nodes AS (
  SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
), cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), cur_rels AS (
  SELECT * FROM osm_relations QUALIFY row_number() OVER (PARTITION BY relation_id ORDER BY version DESC) = 1
), f_ways0 AS (
  SELECT way_id FROM cur_ways WHERE map_contains(tags, 'highway')
), f_rels AS (
  SELECT relation_id FROM cur_rels WHERE map_contains(tags, 'highway')
), f_mem AS (
  SELECT m.type AS type, m.ref AS ref
  FROM (SELECT unnest(members) AS m FROM cur_rels WHERE relation_id IN (SELECT relation_id FROM f_rels))
), f_ways AS (
  SELECT way_id FROM f_ways0
  UNION
  SELECT ref FROM f_mem WHERE type = 'way' AND ref IN (SELECT way_id FROM cur_ways)
), f_nodes AS (
  SELECT node_id FROM (
    SELECT unnest(node_ids) AS node_id FROM cur_ways WHERE way_id IN (SELECT way_id FROM f_ways)
    UNION
    SELECT ref FROM f_mem WHERE type = 'node'
  ) WHERE node_id IN (SELECT node_id FROM cur_nodes)
)
SELECT 'node' AS kind, node_id AS id FROM f_nodes
UNION ALL SELECT 'way', way_id FROM f_ways
UNION ALL SELECT 'relation', relation_id FROM f_rels
