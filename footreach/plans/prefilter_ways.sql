-- Current ways carrying at least one key the walking profile reads.
WITH cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
)
SELECT way_id FROM cur_ways
WHERE list_has_any(map_keys(tags), ['highway', 'bridge', 'route', 'leisure', 'man_made', 'railway', 'platform', 'amenity', 'public_transport'])
