-- The first JSON value is the shortest valid text up to a closing brace.
SELECT intake_id, sent_at,
       if((list_any_value([try_cast(array_to_string(parts[:n], '}') || '}' AS JSON)
                           FOR n IN range(1, len(parts))]) ->> '$.type') = 'ended',
          'all_games', 'real_time') AS topic,
       payload
FROM (SELECT *, string_split(payload, '}') AS parts FROM intake_events)
