SELECT speed, floor((white_rating - black_rating) / 50)::BIGINT * 50 AS gap_start, count(*) AS games,
       count(*) FILTER (outcome = 'white') AS white_wins,
       count(*) FILTER (outcome = 'black') AS black_wins,
       count(*) FILTER (outcome = 'draw') AS draws,
       (white_wins + draws / 2) / games AS white_score,
       avg(1 / (1 + 10 ** ((black_rating - white_rating) / 400))) AS expected_score
FROM {{games}}
WHERE white_rating > 0 AND black_rating > 0
GROUP BY speed, gap_start
