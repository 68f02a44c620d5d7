WITH messages AS {{decoded_messages}}, moments AS (
    SELECT id, sent_at AS silent_since, sent_at + INTERVAL 30 MINUTE AS expired_at,
           (sum(count(*)) OVER game)::BIGINT AS snapshots
    FROM messages
    WHERE topic = 'real_time' AND id IS NOT NULL
    GROUP BY id, sent_at
    WINDOW game AS (PARTITION BY id ORDER BY sent_at)
    QUALIFY coalesce(lead(sent_at) OVER game > expired_at, true)
)
SELECT *
FROM moments
WHERE expired_at < (SELECT max(sent_at) FROM topic_messages)
  AND NOT EXISTS (
      SELECT 1 FROM messages m
      WHERE m.topic = 'all_games' AND m.id = moments.id AND m.sent_at <= moments.expired_at
  )
