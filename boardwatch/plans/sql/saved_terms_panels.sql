WITH ranked AS (
    SELECT panel_id, other_bucket, size, term, count(*) AS cnt,
           row_number() OVER (PARTITION BY panel_id ORDER BY count(*) DESC, term NULLS LAST) AS place
    FROM (
        SELECT *, if(max_terms >= 1, max_terms, 7)::BIGINT AS size,
               CASE field_name WHEN 'id' THEN id WHEN 'speed' THEN speed WHEN 'status' THEN status
                    WHEN 'white' THEN white WHEN 'black' THEN black
                    WHEN 'opening_name' THEN opening_name ELSE winner END AS term
        FROM {{panel_documents}}
        WHERE kind = 'terms'
          AND field_name IN ('id', 'speed', 'status', 'white', 'black', 'opening_name', 'winner')
    )
    WHERE term IS NOT NULL OR missing_bucket
    GROUP BY panel_id, other_bucket, size, term
)
SELECT panel_id, least(place, size + 1)::INT AS pos,
       CASE WHEN place > size THEN 'other' WHEN term IS NULL THEN 'missing' ELSE 'term' END
           AS bucket_kind,
       CASE WHEN place <= size THEN term END AS term, sum(cnt)::BIGINT AS cnt
FROM ranked
WHERE place <= size OR other_bucket
GROUP BY ALL
