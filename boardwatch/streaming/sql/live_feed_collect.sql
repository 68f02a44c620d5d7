SELECT poll_id, line_no, channel, polled_at, id, speed, status, white, black, white_rating,
       black_rating, '' AS opening_name, 'real_time' AS type
FROM {{sightings}}
WHERE status = 'started' AND speed IS NOT NULL AND white IS NOT NULL AND black IS NOT NULL
  AND white_rating IS NOT NULL AND black_rating IS NOT NULL
