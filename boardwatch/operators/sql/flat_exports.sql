-- Each export once, with flat columns.
SELECT DISTINCT export_id, exported_at, id, speed, status,
       players.white.user.name AS white, players.black.user.name AS black,
       players.white.rating AS white_rating, players.black.rating AS black_rating,
       opening.name AS opening_name, winner
FROM game_exports
