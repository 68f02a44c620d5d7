-- The dashboard over a table `shown_docs` that the enclosing statement defines.
WITH terms AS (
    SELECT panel, term, count(*) AS cnt,
           row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, term) AS pos
    FROM (SELECT 'openings' AS panel, opening_name AS term FROM shown_docs
          UNION ALL SELECT 'winners', winner FROM shown_docs)
    WHERE term IS NOT NULL
    GROUP BY panel, term
), ratings AS (
    SELECT panel, rating::BIGINT AS rating
    FROM (SELECT 'white_rating' AS panel, white_rating AS rating FROM shown_docs
          UNION ALL SELECT 'black_rating', black_rating FROM shown_docs)
    WHERE rating IS NOT NULL
), ranges AS (
    SELECT *, (SELECT min(width) FROM {{bin_widths}} WHERE width * 100 >= hi - lo) AS width
    FROM (SELECT panel, min(rating) AS lo, max(rating) AS hi FROM ratings GROUP BY panel)
), bins AS (
    SELECT panel, unnest(generate_series(floor(lo / width)::BIGINT * width, hi, width)) AS bin_start
    FROM ranges
), occupied AS (
    SELECT panel, floor(rating / width)::BIGINT * width AS bin_start, count(*) AS cnt
    FROM ratings JOIN ranges USING (panel)
    GROUP BY ALL
)
SELECT panel, pos::INT AS pos, term AS bucket, cnt,
       floor(10000 * cnt / sum(cnt) OVER () + 0.5) / 100 AS pct
FROM terms
WHERE panel = 'openings' AND pos <= 7
UNION ALL
SELECT panel, least(pos, 16)::INT, if(pos <= 15, term, 'Other'), sum(cnt)::BIGINT, NULL
FROM terms
WHERE panel = 'winners'
GROUP BY ALL
UNION ALL
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY bin_start)::INT, bin_start::VARCHAR,
       cnt, NULL
FROM bins LEFT JOIN occupied USING (panel, bin_start)
