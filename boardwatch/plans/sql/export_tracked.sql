SELECT id, export_id, exported_at, speed, status, white, black, white_rating, black_rating,
       opening_name, winner
FROM {{flat_exports}}
WHERE id IN (SELECT id FROM {{tracked_games}})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, export_id DESC) = 1
