WITH results AS (
    SELECT id, * EXCLUDE (id, topic, rated), epoch_ms(sent_at) > epoch_ms(now()) + 6 * 3600000 AS is_early
    FROM {{decoded_messages}}
    WHERE topic = 'all_games' AND id IS NOT NULL
), vouched AS (
    SELECT * EXCLUDE (is_early),
           CASE WHEN lag(id) OVER log <> id AND sent_at <= lag(sent_at) OVER log + INTERVAL 6 HOUR
                THEN sent_at END AS trusted_at
    FROM results
    WHERE NOT is_early
    WINDOW log AS (ORDER BY message_id)
), timed AS (
    SELECT * EXCLUDE (trusted_at), max(trusted_at) OVER (ORDER BY message_id) AS clock,
           if(sent_at < clock - INTERVAL 24 HOUR, 'late', 'emitted') AS disposition
    FROM vouched
), heard AS (
    SELECT *, max(greatest(clock, sent_at)) OVER (
        PARTITION BY id, disposition ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS last_heard
    FROM timed
)
SELECT * EXCLUDE (clock, last_heard)
FROM heard
WHERE disposition = 'late' OR coalesce(last_heard < clock - INTERVAL 24 HOUR, last_heard IS NULL)
UNION ALL
SELECT * EXCLUDE (is_early), 'early' FROM results WHERE is_early
