-- Reduced answers of the used rows, then usable houses with no stop within 500 m at +Infinity.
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
),
raw AS (
  SELECT * FROM router_responses QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at) = 1
), parsed AS (
  SELECT request_id, batch_id, attempt, requested_at, http_status, stop_ids, house_ids,
         CAST(len(stop_ids) AS INTEGER) AS n_sources, CAST(len(house_ids) AS INTEGER) AS n_destinations,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS jb
  FROM raw
), shaped AS (
  SELECT *, json_extract_string(jb, '$.code') AS code,
         TRY_CAST(json_extract(jb, '$.distances') AS DOUBLE[][]) AS distances,
         TRY_CAST(json_extract(jb, '$.sources[*].distance') AS DOUBLE[]) AS source_snaps,
         TRY_CAST(json_extract(jb, '$.destinations[*].distance') AS DOUBLE[]) AS destination_snaps,
         json_array_length(jb, '$.sources') AS n_s, json_array_length(jb, '$.destinations') AS n_d
  FROM parsed
), checked AS (
  SELECT *, CASE
      WHEN http_status IS NULL THEN 'no_response'
      WHEN http_status <> 200 THEN 'http_error'
      WHEN jb IS NULL THEN 'bad_json'
      WHEN code IS DISTINCT FROM 'Ok' THEN 'bad_code'
      WHEN NOT coalesce(distances IS NOT NULL AND len(distances) = n_sources
                        AND list_bool_and([x IS NOT NULL AND len(x) = n_destinations FOR x IN distances])
                        AND n_s = n_sources AND n_d = n_destinations, false) THEN 'bad_shape'
    END AS reason
  FROM shaped
), used AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, request_id) = 1
), used_i AS (
  SELECT u.*, i FROM used u, LATERAL (SELECT unnest(range(1, u.n_sources + 1)) AS i)
), cells AS (
  SELECT batch_id, CAST(i - 1 AS INTEGER) AS source_pos, CAST(j - 1 AS INTEGER) AS destination_pos,
         stop_ids[i] AS stop_id, house_ids[j] AS house_id, distances[i][j] AS route_m,
         source_snaps[i] AS stop_snap_m, destination_snaps[j] AS house_snap_m,
         distances[i][j] + source_snaps[i] + destination_snaps[j] AS distance
  FROM used_i ui, LATERAL (SELECT unnest(range(1, ui.n_destinations + 1)) AS j)
)
SELECT destination, lon, lat, distance, CAST(NULL AS BIGINT) AS source FROM (
  SELECT m.house_id AS destination, hh.lon, hh.lat, m.distance
  FROM (SELECT house_id, min(distance) AS distance FROM cells GROUP BY house_id) m
  LEFT JOIN houses hh USING (house_id)
  UNION ALL
  SELECT house_id, lon, lat, CAST('Infinity' AS DOUBLE) FROM h WHERE house_id NOT IN (SELECT house_id FROM pairs)
)
