WITH texts AS (
    SELECT unnest(['white', 'black']) AS side, unnest([white_rating, black_rating]) AS term
    FROM training_games
), trained AS (
    SELECT side, try_cast(term AS INT) // 100 AS bin, count(*) AS cnt
    FROM texts
    WHERE regexp_full_match(term, '[0-9]{1,4}') AND try_cast(term AS INT) > 0
    GROUP BY ALL
), live AS (
    SELECT side, week_start, rating // 100 AS bin, count(*) AS cnt,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM texts WHERE texts.side = ratings.side AND term = rating::VARCHAR
           )) AS unseen
    FROM (SELECT date_trunc('week', created_at)::DATE AS week_start,
                 unnest(['white', 'black']) AS side, unnest([white_rating, black_rating]) AS rating
          FROM live_docs) ratings
    WHERE rating BETWEEN 1 AND 9999
    GROUP BY 1, 2, 3
), shares AS (
    SELECT side, week_start, live.cnt, unseen,
           (coalesce(live.cnt, 0) + 0.5) / (sum(live.cnt) OVER one_week + 50) AS p,
           (coalesce(trained.cnt, 0) + 0.5) / (coalesce(sum(trained.cnt) OVER one_week, 0) + 50) AS q
    FROM (SELECT *, unnest(range(100)) AS bin FROM (SELECT DISTINCT side, week_start FROM live))
    LEFT JOIN live USING (side, week_start, bin)
    LEFT JOIN trained USING (side, bin)
    WINDOW one_week AS (PARTITION BY side, week_start)
)
SELECT side, week_start, sum(cnt)::BIGINT AS ratings, sum((p - q) * ln(p / q)) AS psi,
       sum(unseen) / sum(cnt) AS unseen_share
FROM shares
GROUP BY ALL
