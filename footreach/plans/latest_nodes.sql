-- Newest version of every node id, columns unchanged.
WITH cur_nodes AS (
  SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, lon, lat, tags, version, changeset, uid, "user", ts FROM cur_nodes
