-- Per area: houses inside (even-odd, boundary inside), reached, within 500 m, and mean finite distance.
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
),
mins AS (
  SELECT h.house_id, h.lon, h.lat, coalesce(m.distance, CAST('Infinity' AS DOUBLE)) AS d
  FROM houses h LEFT JOIN (SELECT house_id, min(distance) AS distance FROM cells GROUP BY house_id) m USING (house_id)
  WHERE h.lon IS NOT NULL AND h.lat IS NOT NULL
), ring AS (
  SELECT area_id, rings[i] AS r FROM (SELECT area_id, rings, generate_subscripts(rings, 1) AS i FROM areas)
), edges AS (
  SELECT area_id, r[j].lon AS x1, r[j].lat AS y1,
         r[CASE WHEN j = len(r) THEN 1 ELSE j + 1 END].lon AS x2, r[CASE WHEN j = len(r) THEN 1 ELSE j + 1 END].lat AS y2
  FROM (SELECT area_id, r, generate_subscripts(r, 1) AS j FROM ring)
), inside AS (
  SELECT e.area_id, m.house_id, any_value(m.d) AS d
  FROM mins m CROSS JOIN edges e
  GROUP BY e.area_id, m.house_id
  HAVING sum(CASE WHEN ((e.y1 > m.lat) <> (e.y2 > m.lat))
                       AND m.lon < (e.x2 - e.x1) * (m.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1
      OR bool_or((e.x2 - e.x1) * (m.lat - e.y1) - (e.y2 - e.y1) * (m.lon - e.x1) = 0
                 AND m.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND m.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
)
SELECT a.area_id, count(i.house_id) AS n_houses,
       count(i.house_id) FILTER (WHERE i.d < CAST('Infinity' AS DOUBLE)) AS n_reached,
       count(i.house_id) FILTER (WHERE i.d <= 500) AS n_within_500,
       avg(i.d) FILTER (WHERE i.d < CAST('Infinity' AS DOUBLE)) AS mean_distance
FROM areas a LEFT JOIN inside i USING (area_id)
GROUP BY a.area_id
