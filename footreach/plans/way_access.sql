-- Deciding access value per direction and whether that direction is open.
WITH cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), prof AS (
  SELECT * FROM cur_ways
  WHERE list_has_any(map_keys(tags), ['highway', 'bridge', 'route', 'leisure', 'man_made', 'railway', 'platform', 'amenity', 'public_transport'])
    AND coalesce(tags['impassable'] = 'yes', false) = false
    AND coalesce(tags['status'] = 'impassable', false) = false
), acc AS (
  SELECT way_id, tags,
         coalesce(tags['foot:forward'], tags['foot'], tags['access:forward'], tags['access']) AS access_fwd,
         coalesce(tags['foot:backward'], tags['foot'], tags['access:backward'], tags['access']) AS access_bwd
  FROM prof
)
SELECT way_id, access_fwd, access_bwd,
       coalesce(access_fwd NOT IN ('no', 'agricultural', 'forestry', 'private', 'delivery'), true) AS fwd_open,
       coalesce(access_bwd NOT IN ('no', 'agricultural', 'forestry', 'private', 'delivery'), true) AS bwd_open
FROM acc
