SELECT player, side,
       row_number() OVER (PARTITION BY player, side ORDER BY count(*) DESC, family)::INT AS pos,
       family, count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY player, side) AS share,
       avg(points) AS score
FROM {{seats}}
WHERE opening_name IS NOT NULL
GROUP BY player, side, family
QUALIFY pos <= 3
