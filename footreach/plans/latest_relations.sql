-- Newest version of every relation id, members in order.
WITH cur_rels AS (
  SELECT * FROM osm_relations QUALIFY row_number() OVER (PARTITION BY relation_id ORDER BY version DESC) = 1
)
SELECT relation_id, members, tags, version, changeset, uid, "user", ts FROM cur_rels
