WITH shown AS (
    SELECT speed, (white_rating::BIGINT + black_rating) // 400 * 200 AS band,
           row_number() OVER (PARTITION BY speed, band ORDER BY count(*) DESC, opening_name)::INT
               AS pos,
           opening_name, count(*) AS games
    FROM {{games}}
    WHERE speed IS NOT NULL AND opening_name IS NOT NULL AND white_rating > 0 AND black_rating > 0
    GROUP BY speed, band, opening_name
    QUALIFY pos <= 7
)
SELECT *, floor(10000 * games / sum(games) OVER (PARTITION BY speed, band) + 0.5) / 100 AS pct
FROM shown
