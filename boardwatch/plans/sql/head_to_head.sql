SELECT player AS player_a, opponent AS player_b, count(*) AS games,
       count(*) FILTER (points = 1) AS a_wins, count(*) FILTER (points = 0) AS b_wins,
       count(*) FILTER (points = 0.5) AS draws, max(created_at) AS last_played,
       last(CASE points WHEN 1 THEN 'a' WHEN 0 THEN 'b' ELSE 'draw' END ORDER BY created_at, doc_id)
           AS last_result
FROM {{seats}}
WHERE player < opponent
GROUP BY ALL
