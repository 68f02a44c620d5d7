WITH fields AS (
    SELECT unnest(['ended_docs', 'live_docs']) AS index_name, field_name
    FROM unnest(['id', 'speed', 'white', 'black', 'white_rating', 'black_rating']) t(field_name)
    UNION ALL
    SELECT 'ended_docs', unnest(['rated', 'status', 'opening_name', 'winner'])
), cells AS (
    SELECT index_name, field_name, doc_id, to_json(doc) ->> field_name AS cell
    FROM fields LEFT JOIN {{all_indices_scan}} doc USING (index_name)
)
SELECT index_name, field_name, count(doc_id) AS documents, count(doc_id) - count(cell) AS null_count,
       count(*) FILTER (cell = if(field_name LIKE '%rating', '0', '')) AS default_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
