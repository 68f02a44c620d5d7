SELECT ['opening', 'family', NULL, 'total'][grouping(family, opening_name) + 1] AS level,
       family, opening_name, count(*) AS games,
       count(*) FILTER (outcome = 'white') AS white_wins,
       count(*) FILTER (outcome = 'black') AS black_wins,
       count(*) FILTER (outcome = 'draw') AS draws,
       (white_wins + draws / 2) / games AS white_score
FROM {{games}}
WHERE opening_name IS NOT NULL
GROUP BY ROLLUP (family, opening_name)
HAVING count(*) > 0
