SELECT ['speed,status,outcome', 'speed,status', 'speed,outcome', 'speed', 'status,outcome', 'status',
        'outcome', 'all'][grouping(speed, status, outcome) + 1] AS grouped_by,
       speed, status, outcome, count(*) AS games,
       avg((white_rating::BIGINT + black_rating) / 2) FILTER (white_rating > 0 AND black_rating > 0)
           AS mean_rating
FROM {{games}}
GROUP BY CUBE (speed, status, outcome)
HAVING count(*) > 0
