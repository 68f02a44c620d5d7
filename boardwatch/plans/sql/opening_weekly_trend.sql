WITH played AS (
    SELECT family, date_trunc('week', created_at)::DATE AS week_start, count(*) AS cnt
    FROM {{games}}
    WHERE opening_name IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT family, unnest((SELECT list(DISTINCT week_start) FROM played)) AS week_start
    FROM (SELECT DISTINCT family FROM played)
), shares AS (
    SELECT family, week_start, coalesce(cnt, 0) AS games,
           games / sum(cnt) OVER (PARTITION BY week_start) AS share
    FROM grid LEFT JOIN played USING (family, week_start)
)
SELECT *, lag(share) OVER (PARTITION BY family ORDER BY week_start) AS previous_share,
       rank() OVER (PARTITION BY week_start ORDER BY games DESC)::INT AS week_rank
FROM shares
