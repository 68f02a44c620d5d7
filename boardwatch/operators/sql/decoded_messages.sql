-- Messages with their game fields.
SELECT message_id, topic, sent_at,
       doc ->> '$.id' AS id,
       CASE WHEN json_type(doc, '$.rated') = 'BOOLEAN' THEN (doc ->> '$.rated') = 'true' END AS rated,
       doc ->> '$.speed' AS speed,
       doc ->> '$.status' AS status,
       doc ->> '$.white' AS white,
       doc ->> '$.black' AS black,
       CASE WHEN json_type(doc, '$.white_rating') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.white_rating' AS INT) END AS white_rating,
       CASE WHEN json_type(doc, '$.black_rating') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.black_rating' AS INT) END AS black_rating,
       doc ->> '$.opening_name' AS opening_name,
       doc ->> '$.winner' AS winner
FROM {{message_objects}}
