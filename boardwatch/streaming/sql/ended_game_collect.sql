SELECT id, * EXCLUDE (id, tracked_since), 'ended' AS type
FROM {{flat_exports}}
JOIN (SELECT id, min(polled_at) AS tracked_since FROM {{sightings}} GROUP BY id) USING (id)
WHERE exported_at >= tracked_since AND status <> 'started' AND speed IS NOT NULL
  AND white IS NOT NULL AND black IS NOT NULL AND white_rating IS NOT NULL
  AND black_rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at, export_id) = 1
