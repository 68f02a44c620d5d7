SELECT created_at::DATE AS day, speed,
       row_number() OVER (PARTITION BY day, speed ORDER BY rating - opponent_rating, id)::INT AS pos,
       id, player AS winner_name, opponent AS loser_name, rating AS winner_rating,
       opponent_rating AS loser_rating, opponent_rating - rating AS gap
FROM (
    SELECT *, if(winner = 'white', white, black) AS player,
           if(winner = 'white', black, white) AS opponent,
           if(winner = 'white', white_rating, black_rating) AS rating,
           if(winner = 'white', black_rating, white_rating) AS opponent_rating
    FROM {{games}}
    WHERE outcome <> 'draw' AND speed IS NOT NULL
)
WHERE rating > 0 AND opponent_rating > rating
QUALIFY pos <= 10
