SELECT id, speed, status, white, black, white_rating, black_rating, opening_name, winner,
       CASE WHEN message_id IS NULL THEN 'kept'
            WHEN count(doc_id) OVER (PARTITION BY id) > 0 THEN 'updated' ELSE 'inserted' END AS origin,
       message_id
FROM (
    SELECT * FROM {{decoded_messages}} WHERE topic = 'all_games'
    UNION ALL BY NAME
    SELECT * FROM ended_docs
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sent_at DESC NULLS LAST, message_id DESC, doc_id DESC
) = 1
