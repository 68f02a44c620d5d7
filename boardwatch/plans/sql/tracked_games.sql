SELECT *
FROM (
    SELECT channel, id, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
           count(DISTINCT poll_id) AS polls
    FROM {{sightings}}
    GROUP BY ALL
) seen
WHERE NOT EXISTS (
    SELECT 1 FROM game_exports e
    WHERE e.id = seen.id AND e.status <> 'started' AND e.exported_at >= seen.last_seen
)
