-- Base walking speed from the first rule that applies; ways without one are dropped.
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
), spd AS (
  SELECT way_id, tags, access_fwd,
         CASE
           WHEN tags['route'] = 'ferry' THEN 5.0
           WHEN tags['highway'] = 'steps' THEN 2.5
           WHEN tags['highway'] IN ('primary', 'primary_link', 'secondary', 'secondary_link', 'tertiary', 'tertiary_link',
                                    'unclassified', 'residential', 'road', 'living_street', 'service', 'track', 'path',
                                    'pedestrian', 'footway', 'pier') THEN 5.0
           WHEN tags['railway'] = 'platform' OR tags['amenity'] = 'parking' OR tags['amenity'] = 'parking_entrance'
                OR tags['man_made'] = 'pier' OR tags['leisure'] = 'track' THEN 5.0
           WHEN access_fwd IS NOT NULL
                AND access_fwd NOT IN ('no', 'agricultural', 'forestry', 'private', 'delivery') THEN 5.0
         END AS base_speed
  FROM acc
)
SELECT way_id, base_speed AS speed_kmh FROM spd WHERE base_speed IS NOT NULL
