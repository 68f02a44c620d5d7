WITH messages AS {{decoded_messages}}
SELECT s.message_id, s.id, s.white_rating, s.black_rating, r.message_id AS result_message_id,
       r.status, r.winner, (epoch_us(r.sent_at) - epoch_us(s.sent_at)) / 1e6 AS seconds_to_result
FROM messages s
LEFT JOIN (SELECT * FROM messages WHERE topic = 'all_games') r
  ON r.id = s.id AND r.sent_at BETWEEN s.sent_at AND s.sent_at + INTERVAL 2 HOUR
WHERE s.topic = 'real_time' AND s.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.message_id ORDER BY r.sent_at, r.message_id) = 1
