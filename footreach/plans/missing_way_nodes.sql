-- References from current ways to node ids no node row carries.
WITH cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
)
SELECT way_id, CAST(i - 1 AS INTEGER) AS pos, node_ids[i] AS node_id
FROM (SELECT way_id, node_ids, generate_subscripts(node_ids, 1) AS i FROM cur_ways)
WHERE node_ids[i] NOT IN (SELECT node_id FROM osm_nodes)
