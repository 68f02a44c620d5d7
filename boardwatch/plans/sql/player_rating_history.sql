WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player, speed ORDER BY created_at, doc_id, seat) AS turn,
           row_number() OVER (PARTITION BY player, speed, rating ORDER BY created_at, doc_id, seat)
               AS turn_at_rating
    FROM {{seats}}
    WHERE speed IS NOT NULL AND rating > 0
), runs AS (
    SELECT player, speed, rating, count(*) AS games, min(created_at) AS valid_from,
           min(turn) AS first_turn
    FROM numbered
    GROUP BY player, speed, rating, turn - turn_at_rating
)
SELECT player, speed, (row_number() OVER history)::INT AS version, rating, games, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM runs
WINDOW history AS (PARTITION BY player, speed ORDER BY first_turn)
