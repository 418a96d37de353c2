-- Current tagged nodes: blocking by a denied access value, or by barrier type without one.
WITH cur_nodes AS (
  SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC) = 1
)
SELECT node_id,
       CASE WHEN coalesce(tags['foot'], tags['access']) IS NOT NULL
            THEN coalesce(tags['foot'], tags['access']) IN ('no', 'agricultural', 'forestry', 'private', 'delivery')
            ELSE coalesce(tags['barrier'] IN ('yes', 'wall', 'fence'), false)
                 AND NOT coalesce(tags['bollard'] = 'rising', false)
       END AS is_barrier
FROM cur_nodes WHERE cardinality(tags) > 0
