WITH drawn AS (
    SELECT panel_id, count(*) AS documents,
           count(CASE field_name
                     WHEN 'id' THEN id WHEN 'speed' THEN speed WHEN 'status' THEN status
                     WHEN 'white' THEN white WHEN 'black' THEN black
                     WHEN 'opening_name' THEN opening_name WHEN 'winner' THEN winner
                     WHEN 'white_rating' THEN white_rating::VARCHAR
                     WHEN 'black_rating' THEN black_rating::VARCHAR
                 END) AS with_value
    FROM {{panel_documents}}
    GROUP BY panel_id
), checked AS (
    SELECT *,
           replace(regexp_escape(index_pattern), '\*', '.*') AS expression,
           CASE kind
               WHEN 'terms' THEN ['id', 'speed', 'status', 'white', 'black', 'opening_name', 'winner']
               WHEN 'histogram' THEN ['white_rating', 'black_rating']
           END AS fields,
           CASE WHEN fields IS NULL THEN 'unknown_kind'
                WHEN list_contains(fields, field_name) IS NOT TRUE THEN 'unknown_field'
                WHEN (regexp_full_match('ended_docs', expression)
                      OR regexp_full_match('live_docs', expression)) IS NOT TRUE THEN 'no_index'
           END AS flaw
    FROM panel_defs
)
SELECT checked.panel_id, title,
       coalesce(documents, 0) AS documents,
       coalesce(with_value, 0) AS with_value,
       coalesce(flaw, if(coalesce(with_value, 0) = 0, 'no_values', NULL)) AS problem
FROM checked LEFT JOIN drawn ON checked.panel_id = drawn.panel_id AND flaw IS NULL
