SELECT id, * EXCLUDE (id, topic, rated)
FROM {{decoded_messages}} ANTI JOIN ended_docs USING (id)
WHERE topic = 'all_games' AND id IS NOT NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY id)
