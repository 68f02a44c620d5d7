-- Messages with their first JSON value as `doc`: the shortest valid text that ends in a brace.
SELECT message_id, topic, sent_at,
       list_any_value([try_cast(array_to_string(parts[:n], '}') || '}' AS JSON)
                       FOR n IN range(1, len(parts))]) AS doc
FROM (SELECT *, string_split(try(decode(payload)), '}') AS parts FROM topic_messages)
