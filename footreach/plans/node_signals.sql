-- Current tagged nodes that are traffic signals.
WITH cur_nodes AS (
  SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id, coalesce(tags['highway'] = 'traffic_signals', false) AS has_signal
FROM cur_nodes WHERE cardinality(tags) > 0
