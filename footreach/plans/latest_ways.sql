-- Newest version of every way id, node list as written.
WITH cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
)
SELECT way_id, node_ids, tags, version, changeset, uid, "user", ts FROM cur_ways
