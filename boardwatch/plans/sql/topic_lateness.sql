SELECT topic, allowance_seconds, count(*) AS messages,
       count(*) FILTER (lateness > allowance_seconds * 1000000::BIGINT) AS late_messages,
       late_messages / messages AS late_share
FROM (
    SELECT topic, unnest([0, 10, 60, 600, 3600, 86400]) AS allowance_seconds,
           epoch_us(max(sent_at) OVER (PARTITION BY topic ORDER BY message_id)) - epoch_us(sent_at)
               AS lateness
    FROM topic_messages
)
GROUP BY topic, allowance_seconds
