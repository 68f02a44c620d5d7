-- The lines of successful polls that name a game.
SELECT * FROM {{feed_lines}} WHERE http_status = 200 AND id IS NOT NULL
