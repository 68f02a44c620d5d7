WITH parsed AS (
    SELECT message_id, topic, coalesce(octet_length(payload), 0)::INT AS payload_bytes,
           try_cast(try(decode(payload)) AS JSON) AS doc
    FROM topic_messages
), checked AS (
    SELECT *,
           [name FOR name IN ['id', 'speed', 'status', 'white', 'black']
            IF json_type(doc, '$.' || name) IS DISTINCT FROM 'VARCHAR'][1] AS missing,
           [name FOR name IN ['white_rating', 'black_rating']
            IF json_type(doc, '$.' || name) NOT LIKE '%BIGINT'
               OR try_cast(doc ->> ('$.' || name) AS INT) IS NULL][1] AS bad_rating
    FROM parsed
)
SELECT message_id, topic,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN bad_rating IS NOT NULL THEN 'bad_rating'
            WHEN topic <> if((doc ->> '$.status') = 'started', 'real_time', 'all_games')
                THEN 'wrong_topic' END AS reason,
       CASE reason WHEN 'missing_field' THEN missing WHEN 'bad_rating' THEN bad_rating END
           AS field_name,
       payload_bytes
FROM checked
WHERE reason IS NOT NULL
