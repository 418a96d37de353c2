-- A 64-gon of radius 500 m round each usable stop in the plane, counter-clockwise, closed.
WITH ok AS (
  SELECT stop_id, lon, lat FROM stops
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
), a AS (
  SELECT stop_id, sin(radians(lat)) AS s,
         radians((lon - 105 + 180) - 360 * floor((lon - 105 + 180) / 360) - 180) AS dl
  FROM ok
), r AS (
  SELECT stop_id, dl,
         7562180.864086922 * sqrt(1.704652475725263 - 0.8434256089126365 *
           (0.9933056200098587 * (s / (1 - 0.0066943799901413165 * s * s)
            - 6.111035746634866 * ln((1 - 0.08181919084262149 * s) / (1 + 0.08181919084262149 * s))))) AS rho
  FROM a
), xy AS (
  SELECT stop_id,
         18500000 + rho * sin(0.8434256089126365 * dl) AS x,
         9873360.329115102 - rho * cos(0.8434256089126365 * dl) AS y
  FROM r
)
SELECT stop_id, x, y, 64 AS n_vertices,
       [{'x': x + 500.0 * cos((k % 64) * 2 * pi() / 64), 'y': y + 500.0 * sin((k % 64) * 2 * pi() / 64)}
        FOR k IN range(0, 65)] AS ring
FROM xy
