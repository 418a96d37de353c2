-- Ferry or walking, with a ferry's H:MM[:SS] duration in seconds.
WITH cur_ways AS (
  SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY version DESC) = 1
), prof AS (
  SELECT * FROM cur_ways
  WHERE list_has_any(map_keys(tags), ['highway', 'bridge', 'route', 'leisure', 'man_made', 'railway', 'platform', 'amenity', 'public_transport'])
    AND coalesce(tags['impassable'] = 'yes', false) = false
    AND coalesce(tags['status'] = 'impassable', false) = false
)
SELECT way_id,
       CASE WHEN tags['route'] = 'ferry' THEN 'ferry' ELSE 'walking' END AS mode,
       CASE WHEN tags['route'] = 'ferry' AND regexp_full_match(tags['duration'], '[0-9]+:[0-9]{2}(:[0-9]{2})?')
            THEN CAST(CAST(split_part(tags['duration'], ':', 1) AS BIGINT) * 3600
                      + CAST(split_part(tags['duration'], ':', 2) AS BIGINT) * 60
                      + coalesce(CAST(nullif(split_part(tags['duration'], ':', 3), '') AS BIGINT), 0) AS INTEGER)
       END AS duration_s
FROM prof
