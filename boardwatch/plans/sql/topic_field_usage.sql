WITH sent AS (
    SELECT topic, field_name, count(*) AS messages, min(sent_at) AS first_sent,
           max(sent_at) AS last_sent
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM {{message_objects}})
    GROUP BY ALL
), declared AS (
    SELECT topic, true AS is_declared,
           unnest(['id', 'speed', 'status', 'white', 'black', 'white_rating', 'black_rating']
                  || further) AS field_name
    FROM (VALUES ('real_time', []), ('all_games', ['rated', 'opening_name', 'winner']))
         AS consumers(topic, further)
)
SELECT topic, field_name, is_declared IS TRUE AS is_declared, coalesce(messages, 0) AS messages,
       first_sent, last_sent
FROM sent FULL JOIN declared USING (topic, field_name)
