-- Per area and ring: points (a repeated closing point not counted), closure, and shoelace orientation.
WITH r AS (
  SELECT area_id, CAST(i - 1 AS INTEGER) AS ring_no, rings[i] AS ring
  FROM (SELECT area_id, rings, generate_subscripts(rings, 1) AS i FROM areas)
), e AS (
  SELECT area_id, ring_no, ring, len(ring) AS n,
         CASE WHEN len(ring) >= 1 THEN ring[1] = ring[len(ring)] ELSE false END AS closed
  FROM r
), s AS (
  SELECT area_id, ring_no, n, closed,
         coalesce(list_sum([ring[j].lon * ring[CASE WHEN j = n THEN 1 ELSE j + 1 END].lat
                            - ring[CASE WHEN j = n THEN 1 ELSE j + 1 END].lon * ring[j].lat
                            FOR j IN range(1, n + 1)]), 0.0) / 2 AS area
  FROM e
)
SELECT area_id, ring_no,
       CAST(CASE WHEN closed AND n >= 2 THEN n - 1 ELSE n END AS INTEGER) AS n_points,
       closed,
       CASE WHEN area > 0 THEN 'ccw' WHEN area < 0 THEN 'cw' ELSE 'flat' END AS orientation
FROM s
