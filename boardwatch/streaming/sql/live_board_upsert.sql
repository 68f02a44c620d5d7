SELECT id, speed, white, black, white_rating, black_rating,
       min(sent_at) OVER game AS first_seen, max(sent_at) OVER game AS last_seen,
       count(*) OVER game AS snapshots
FROM {{decoded_messages}} ANTI JOIN {{ended_stream_ingest}} USING (id)
WHERE topic = 'real_time' AND id IS NOT NULL
WINDOW game AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1
