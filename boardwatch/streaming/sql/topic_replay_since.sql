SELECT message_id, topic, sent_at, id, speed, status
FROM {{decoded_messages}}
QUALIFY max(sent_at) OVER (PARTITION BY topic ORDER BY message_id) >= TIMESTAMP '2024-04-18'
