WITH ranked AS (
    SELECT speed, name, count(*) AS cnt,
           row_number() OVER (PARTITION BY speed ORDER BY count(*) DESC, name) AS place
    FROM (SELECT speed, unnest([white, black]) AS name FROM {{all_indices_scan}})
    WHERE speed IS NOT NULL AND name IS NOT NULL
    GROUP BY speed, name
), buckets AS (
    SELECT speed, least(place, 16)::INT AS pos, if(place > 15, 'Other', name) AS player,
           place > 15 AS is_other, sum(cnt)::BIGINT AS appearances
    FROM ranked
    GROUP BY ALL
)
SELECT *, floor(10000 * appearances / sum(appearances) OVER (PARTITION BY speed) + 0.5) / 100 AS pct
FROM buckets
