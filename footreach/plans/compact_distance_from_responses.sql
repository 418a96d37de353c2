-- One row per house: least distance, null when asked but unreachable, +Infinity when never asked.
WITH raw AS (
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
SELECT h.house_id AS destination, h.lon, h.lat,
       CASE WHEN m.house_id IS NULL THEN CAST('Infinity' AS DOUBLE) ELSE m.distance END AS distance,
       CAST(NULL AS BIGINT) AS source
FROM houses h LEFT JOIN (SELECT house_id, min(distance) AS distance FROM cells GROUP BY house_id) m USING (house_id)
