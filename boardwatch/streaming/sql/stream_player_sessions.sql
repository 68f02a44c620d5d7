WITH appearances AS (
    SELECT unnest(list_distinct([white, black])) AS player, sent_at, id
    FROM {{decoded_messages}}
    WHERE topic = 'real_time'
), pauses AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY player ORDER BY sent_at) + INTERVAL 30 MINUTE
               AS after_pause
    FROM appearances
    WHERE player IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY player ORDER BY sent_at) AS session_no
    FROM pauses
)
SELECT player, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS appearances,
       count(DISTINCT id) AS games
FROM numbered
GROUP BY player, session_no
