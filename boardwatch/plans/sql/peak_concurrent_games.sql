WITH spans AS (
    SELECT speed, min(created_at) AS lo, max(created_at) AS hi
    FROM live_docs
    WHERE id IS NOT NULL AND speed IS NOT NULL
    GROUP BY speed, id
), days AS (
    SELECT *, unnest(generate_series(lo::DATE, hi::DATE, INTERVAL 1 DAY)) AS midnight FROM spans
), changes AS (
    SELECT speed, midnight, greatest(lo, midnight) AS moment, 1 AS change FROM days
    UNION ALL
    SELECT speed, midnight, hi, -1 FROM days
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY speed, midnight ORDER BY moment, change DESC) AS on_air
    FROM changes
)
SELECT speed, midnight::DATE AS day, count(*) AS games, max(on_air)::BIGINT AS peak,
       first(moment ORDER BY on_air DESC, moment) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
