-- House and stop points rounded to five decimals, halves away from zero.
WITH pts AS (
  SELECT 'house' AS kind, house_id AS id, lon, lat FROM houses
  UNION ALL
  SELECT 'stop' AS kind, stop_id AS id, lon, lat FROM stops
)
SELECT kind, id,
       CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 18)), 5) AS DOUBLE) AS lon,
       CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18)), 5) AS DOUBLE) AS lat
FROM pts
WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
