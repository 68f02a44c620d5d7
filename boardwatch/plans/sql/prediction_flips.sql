WITH calls AS (
    SELECT *, CASE prediction WHEN 0 THEN 'black' WHEN 1 THEN 'draw' WHEN 2 THEN 'white'
                              ELSE 'unknown' END AS label
    FROM live_docs
    WHERE id IS NOT NULL
), steps AS (
    SELECT created_at, label <> lag(label) OVER game AS flipped,
           white_rating IS NOT DISTINCT FROM lag(white_rating) OVER game
               AND black_rating IS NOT DISTINCT FROM lag(black_rating) OVER game AS same_ratings
    FROM calls
    WINDOW game AS (PARTITION BY id ORDER BY created_at, doc_id)
)
SELECT created_at::DATE AS day, count(flipped) AS compared, count(*) FILTER (flipped) AS flips,
       count(*) FILTER (flipped AND same_ratings) AS unexplained
FROM steps
GROUP BY ALL
