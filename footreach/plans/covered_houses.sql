-- Usable houses with a stop within 500 m in the plane, and how many.
WITH h_ok AS (
  SELECT house_id, lon, lat FROM houses
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
), h_a AS (
  SELECT house_id, lon, lat, sin(radians(lat)) AS s,
         radians((lon - 105 + 180) - 360 * floor((lon - 105 + 180) / 360) - 180) AS dl
  FROM h_ok
), h_r AS (
  SELECT house_id, lon, lat, dl,
         7562180.864086922 * sqrt(1.704652475725263 - 0.8434256089126365 *
           (0.9933056200098587 * (s / (1 - 0.0066943799901413165 * s * s)
            - 6.111035746634866 * ln((1 - 0.08181919084262149 * s) / (1 + 0.08181919084262149 * s))))) AS rho
  FROM h_a
), h AS (
  SELECT house_id, lon, lat,
         18500000 + rho * sin(0.8434256089126365 * dl) AS x,
         9873360.329115102 - rho * cos(0.8434256089126365 * dl) AS y
  FROM h_r
), s_ok AS (
  SELECT stop_id, lon, lat FROM stops
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
), s_a AS (
  SELECT stop_id, lon, lat, sin(radians(lat)) AS s,
         radians((lon - 105 + 180) - 360 * floor((lon - 105 + 180) / 360) - 180) AS dl
  FROM s_ok
), s_r AS (
  SELECT stop_id, lon, lat, dl,
         7562180.864086922 * sqrt(1.704652475725263 - 0.8434256089126365 *
           (0.9933056200098587 * (s / (1 - 0.0066943799901413165 * s * s)
            - 6.111035746634866 * ln((1 - 0.08181919084262149 * s) / (1 + 0.08181919084262149 * s))))) AS rho
  FROM s_a
), s AS (
  SELECT stop_id, lon, lat,
         18500000 + rho * sin(0.8434256089126365 * dl) AS x,
         9873360.329115102 - rho * cos(0.8434256089126365 * dl) AS y
  FROM s_r
), pairs AS (
  SELECT s.stop_id, h.house_id, sqrt((s.x - h.x) ** 2 + (s.y - h.y) ** 2) AS dist_m
  FROM s CROSS JOIN h
  WHERE sqrt((s.x - h.x) ** 2 + (s.y - h.y) ** 2) <= 500
)
SELECT house_id, count(*) AS n_stops FROM pairs GROUP BY house_id
