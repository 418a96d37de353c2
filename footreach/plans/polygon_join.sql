-- (area, house) for usable houses inside each area by the even-odd rule, boundary inside.
WITH h AS (
  SELECT house_id, lon, lat FROM houses WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
), ring AS (
  SELECT area_id, rings[i] AS r FROM (SELECT area_id, rings, generate_subscripts(rings, 1) AS i FROM areas)
), edges AS (
  SELECT area_id, r[j].lon AS x1, r[j].lat AS y1,
         r[CASE WHEN j = len(r) THEN 1 ELSE j + 1 END].lon AS x2, r[CASE WHEN j = len(r) THEN 1 ELSE j + 1 END].lat AS y2
  FROM (SELECT area_id, r, generate_subscripts(r, 1) AS j FROM ring)
)
SELECT e.area_id, h.house_id
FROM h CROSS JOIN edges e
GROUP BY e.area_id, h.house_id
HAVING sum(CASE WHEN ((e.y1 > h.lat) <> (e.y2 > h.lat))
                     AND h.lon < (e.x2 - e.x1) * (h.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1
    OR bool_or((e.x2 - e.x1) * (h.lat - e.y1) - (e.y2 - e.y1) * (h.lon - e.x1) = 0
               AND h.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
               AND h.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
