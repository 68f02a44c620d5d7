SELECT player, count(*) AS games, count(*) FILTER (side = 'white') AS as_white,
       count(*) FILTER (outcome = side) AS wins, count(*) FILTER (outcome = 'draw') AS draws,
       games - wins - draws AS losses, count(DISTINCT opponent) AS opponents,
       max(rating) FILTER (rating > 0) AS peak_rating,
       avg(opponent_rating) FILTER (opponent_rating > 0) AS mean_opponent_rating,
       max(created_at) AS last_played
FROM {{seats}}
GROUP BY player
