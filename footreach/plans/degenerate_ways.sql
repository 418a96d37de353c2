-- Current ways with fewer than two distinct nodes or a node repeated back to back.
WITH cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), c AS (
  SELECT way_id, CAST(len(node_ids) AS INTEGER) AS n_refs,
         CAST(len(list_distinct(node_ids)) AS INTEGER) AS n_distinct,
         coalesce(list_bool_or([node_ids[i] = node_ids[i + 1] FOR i IN range(1, len(node_ids))]), false) AS has_repeat
  FROM cur_ways
)
SELECT * FROM c WHERE n_distinct < 2 OR has_repeat
