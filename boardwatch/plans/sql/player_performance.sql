WITH rated AS (
    SELECT player, speed, points::DOUBLE AS scored,
           1 / (1 + pow(10, (opponent_rating::DOUBLE - rating) / 400)) AS expected
    FROM {{seats}}
    WHERE rating > 0 AND opponent_rating > 0
)
SELECT player, speed, count(*) AS games, sum(scored) AS points, sum(expected) AS expected_points,
       sum(scored - expected) / nullif(sqrt(sum(expected * (1 - expected))), 0) AS surprise
FROM rated
GROUP BY ALL
