SELECT speed, row_number() OVER (PARTITION BY speed ORDER BY latest DESC, player)::INT AS pos, player,
       latest AS rating, rated_at, games, latest::BIGINT - earliest AS rating_change
FROM (
    SELECT speed, player, last(rating ORDER BY created_at, doc_id, seat) AS latest,
           first(rating ORDER BY created_at, doc_id, seat) AS earliest,
           max(created_at) AS rated_at, count(*) AS games
    FROM {{seats}}
    WHERE speed IS NOT NULL AND rating > 0
    GROUP BY ALL
)
QUALIFY pos <= 100
