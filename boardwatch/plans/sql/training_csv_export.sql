SELECT id, nullif(speed, '') AS speed, nullif(white, '') AS white, nullif(black, '') AS black,
       white_rating::VARCHAR AS white_rating, black_rating::VARCHAR AS black_rating,
       nullif(opening_name, '') AS opening_name, outcome AS winner
FROM {{games}} game
WHERE id <> '' AND game.white_rating > 0 AND game.black_rating > 0
  AND coalesce(game.winner, 'draw') = outcome
