-- Prefiltered ways not tagged impassable=yes or status=impassable.
WITH cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), prof AS (
  SELECT * FROM cur_ways
  WHERE list_has_any(map_keys(tags), ['highway', 'bridge', 'route', 'leisure', 'man_made', 'railway', 'platform', 'amenity', 'public_transport'])
    AND coalesce(tags['impassable'] = 'yes', false) = false
    AND coalesce(tags['status'] = 'impassable', false) = false
)
SELECT way_id FROM prof
