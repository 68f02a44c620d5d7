SELECT channel, ((place - 1) // 300 + 1)::INT AS request_no, count(*)::INT AS id_count,
       string_agg(id, ',' ORDER BY place) AS body
FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY first_seen, id) AS place
    FROM {{tracked_games}}
)
GROUP BY ALL
