WITH polls AS (
    SELECT poll_id, run_id, channel,
           row_number() OVER (PARTITION BY run_id, channel ORDER BY polled_at, poll_id) AS turn
    FROM feed_polls
    WHERE http_status = 200
), seen AS (
    SELECT *, lag(turn) OVER game IS NULL AS is_new,
           lead(turn) OVER game IS DISTINCT FROM turn + 1 AS leaves
    FROM (SELECT DISTINCT poll_id, id FROM {{sightings}}) JOIN polls USING (poll_id)
    WINDOW game AS (PARTITION BY run_id, channel, id ORDER BY turn)
), counts AS (
    SELECT p.poll_id, p.run_id, p.channel, p.turn, count(id) AS ids,
           count(*) FILTER (is_new) AS new_ids, count(*) FILTER (leaves) AS leaving
    FROM polls p LEFT JOIN seen USING (poll_id)
    GROUP BY ALL
)
SELECT poll_id, run_id, channel, ids, new_ids,
       lag(leaving, 1, 0) OVER (PARTITION BY run_id, channel ORDER BY turn) AS gone_ids
FROM counts
