WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies
    FROM {{ended_stream_ingest}}
    WHERE id IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY id)
), indexed AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies
    FROM ended_docs
    WHERE id IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY id)
), compared AS (
    SELECT id, coalesce(s.copies, 0) AS messages, coalesce(i.copies, 0) AS documents,
           concat_ws(',',
               CASE WHEN s.speed IS DISTINCT FROM i.speed THEN 'speed' END,
               CASE WHEN s.status IS DISTINCT FROM i.status THEN 'status' END,
               CASE WHEN s.white IS DISTINCT FROM i.white THEN 'white' END,
               CASE WHEN s.black IS DISTINCT FROM i.black THEN 'black' END,
               CASE WHEN s.white_rating IS DISTINCT FROM i.white_rating THEN 'white_rating' END,
               CASE WHEN s.black_rating IS DISTINCT FROM i.black_rating THEN 'black_rating' END,
               CASE WHEN s.opening_name IS DISTINCT FROM i.opening_name THEN 'opening_name' END,
               CASE WHEN s.winner IS DISTINCT FROM i.winner THEN 'winner' END) AS unequal
    FROM sent s FULL JOIN indexed i USING (id)
)
SELECT id,
       CASE WHEN documents = 0 THEN 'only_topic' WHEN messages = 0 THEN 'only_index'
            WHEN unequal = '' THEN 'equal' ELSE 'different' END AS state,
       messages, documents, CASE WHEN state = 'different' THEN unequal END AS differing
FROM compared
