WITH games AS (
    SELECT channel, id, max(polled_at) AS last_live
    FROM {{sightings}}
    WHERE status = 'started'
    GROUP BY channel, id
), results AS (
    SELECT id, min(exported_at) AS ended_at FROM game_exports WHERE status <> 'started' GROUP BY id
), lags AS (
    SELECT *, date_diff('microsecond', last_live, ended_at) / 1e6 AS lag
    FROM games LEFT JOIN results USING (id)
)
SELECT channel, last_live::DATE AS day, count(*) AS games, count(lag) AS with_result,
       count(*) FILTER (lag < 0) AS shown_after_end,
       avg(lag) FILTER (lag >= 0) AS mean_lag_seconds,
       max(lag) FILTER (lag >= 0) AS max_lag_seconds
FROM lags
GROUP BY ALL
