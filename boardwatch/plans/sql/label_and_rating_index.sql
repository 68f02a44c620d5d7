SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY term NULLS LAST) - 1)::INT AS idx,
       term, sum(weight)::BIGINT AS row_count
FROM (
    SELECT unnest(['winner', 'white_rating', 'black_rating']) AS column_name,
           unnest([winner, white_rating, black_rating]) AS term, 1 AS weight
    FROM training_games
    UNION ALL
    SELECT unnest(['winner', 'white_rating', 'black_rating']), NULL, 0
)
GROUP BY column_name, term
