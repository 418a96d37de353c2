-- Houses whose map outline is registered more than once, with the smallest id of the group.
SELECT house_id, osm_way_id, canonical_id
FROM (
  SELECT house_id, osm_way_id,
         count(*) OVER (PARTITION BY osm_way_id) AS n,
         min(house_id) OVER (PARTITION BY osm_way_id) AS canonical_id
  FROM houses
  WHERE osm_way_id IS NOT NULL
)
WHERE n >= 2
