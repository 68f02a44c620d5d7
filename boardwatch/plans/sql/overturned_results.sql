SELECT id,
       first(status ORDER BY exported_at, export_id) AS first_status,
       first(winner ORDER BY exported_at, export_id) AS first_winner,
       last(status ORDER BY exported_at, export_id) AS last_status,
       last(winner ORDER BY exported_at, export_id) AS last_winner,
       min(exported_at) AS first_exported, max(exported_at) AS last_exported
FROM game_exports
WHERE id IS NOT NULL AND status <> 'started'
GROUP BY id
HAVING first_status <> last_status OR first_winner IS DISTINCT FROM last_winner
