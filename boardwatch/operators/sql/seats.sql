-- Each game once for each named player.
SELECT *, CASE outcome WHEN side THEN 1 WHEN 'draw' THEN 0.5 ELSE 0 END::DOUBLE AS points
FROM (
    SELECT *, 0 AS seat, 'white' AS side, white AS player, white_rating AS rating,
           black AS opponent, black_rating AS opponent_rating
    FROM {{games}}
    UNION ALL
    SELECT *, 1, 'black', black, black_rating, white, white_rating
    FROM {{games}}
)
WHERE player IS NOT NULL
