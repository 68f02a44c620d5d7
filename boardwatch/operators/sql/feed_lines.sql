-- The non-blank lines of all responses, with those fields that have just the right JSON type.
WITH bodies AS (
    SELECT * EXCLUDE (body),
           [trim(l, E' \t\r') FOR l IN string_split(body, E'\n') IF trim(l, E' \t\r') <> ''] AS lines
    FROM feed_polls
), lines AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM bodies
), parsed AS (
    SELECT *,
           try_cast(line AS JSON) AS doc,
           json_extract(doc, ['$.id', '$.speed', '$.status', '$.players.white.user.name',
                              '$.players.black.user.name', '$.players.white.rating',
                              '$.players.black.rating']) AS found,
           [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END FOR v IN found] AS texts,
           [CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v AS INT) END FOR v IN found] AS ints
    FROM lines
)
SELECT poll_id, run_id, channel, polled_at, http_status, line_no, line,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       texts[1] AS id, texts[2] AS speed, texts[3] AS status, texts[4] AS white, texts[5] AS black,
       ints[6] AS white_rating, ints[7] AS black_rating
FROM parsed
