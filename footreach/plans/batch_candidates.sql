-- Every stop of a batch with the houses within 500 m of the batch's first stop.
WITH RECURSIVE h_ok AS (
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
), links AS (
  SELECT a.stop_id AS a, b.stop_id AS b FROM s a JOIN s b ON a.stop_id < b.stop_id
  WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 2.0 * 500 / 3
), edges AS (
  SELECT a, b FROM links UNION ALL SELECT b, a FROM links
), walk AS (
  SELECT stop_id AS node, stop_id AS label FROM s
  UNION
  SELECT e.b AS node, w.label FROM walk w JOIN edges e ON e.a = w.node
), clusters AS (
  SELECT node AS stop_id, min(label) AS cluster_id FROM walk GROUP BY node
), near AS (
  SELECT DISTINCT c.cluster_id, h.house_id
  FROM clusters c JOIN s USING (stop_id) CROSS JOIN h
  WHERE sqrt((s.x - h.x) ** 2 + (s.y - h.y) ** 2) <= 5.0 * 500 / 6
), counts AS (
  SELECT cluster_id, count(*) AS n FROM near GROUP BY cluster_id
), batches AS (
  SELECT c.stop_id, c.cluster_id,
         CAST(floor((row_number() OVER (PARTITION BY c.cluster_id ORDER BY c.stop_id) - 1)
                    / greatest(1, floor(100000 / n.n))) AS INTEGER) AS batch_no,
         ((row_number() OVER (PARTITION BY c.cluster_id ORDER BY c.stop_id) - 1)
           % greatest(1, floor(100000 / n.n))) = 0 AS is_first
  FROM clusters c JOIN counts n USING (cluster_id)
)
SELECT DISTINCT m.stop_id, h.house_id
FROM batches f JOIN s fs ON fs.stop_id = f.stop_id
CROSS JOIN h
JOIN batches m ON m.cluster_id = f.cluster_id AND m.batch_no = f.batch_no
WHERE f.is_first AND sqrt((fs.x - h.x) ** 2 + (fs.y - h.y) ** 2) <= 500
