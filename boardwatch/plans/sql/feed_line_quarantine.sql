SELECT poll_id, line_no,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT is_object THEN 'not_object'
            ELSE 'bad_field' END AS reason,
       CASE WHEN reason <> 'bad_field' THEN NULL
            WHEN id IS NULL THEN 'id'
            WHEN speed IS NULL THEN 'speed'
            WHEN status IS NULL THEN 'status'
            WHEN white IS NULL THEN 'players.white.user.name'
            WHEN black IS NULL THEN 'players.black.user.name'
            WHEN white_rating IS NULL THEN 'players.white.rating'
            WHEN black_rating IS NULL THEN 'players.black.rating' END AS field_name,
       line
FROM {{feed_lines}}
WHERE reason <> 'bad_field' OR field_name IS NOT NULL
