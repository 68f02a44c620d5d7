SELECT topic, time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(back) AS window_start,
       count(*) AS messages, count(*) - count(id) AS without_id, count(DISTINCT id) AS games,
       max(greatest(white_rating, black_rating)) AS top_rating
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {{decoded_messages}})
GROUP BY ALL
