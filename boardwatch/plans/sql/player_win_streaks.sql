WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY created_at, doc_id, seat) AS turn,
           count(*) OVER (PARTITION BY player) AS turns
    FROM {{seats}}
), streaks AS (
    SELECT player, count(*) AS wins, min(created_at) AS lo, max(created_at) AS hi,
           min(turn) AS first_turn, bool_or(turn = turns) AS is_current
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY player ORDER BY turn) AS island
          FROM numbered WHERE points = 1)
    GROUP BY player, island
)
SELECT player, coalesce(max(wins), 0) AS longest_streak,
       first(lo ORDER BY wins DESC, first_turn) AS streak_start,
       first(hi ORDER BY wins DESC, first_turn) AS streak_end,
       coalesce(max(wins) FILTER (is_current), 0) AS current_streak
FROM (SELECT DISTINCT player FROM numbered) LEFT JOIN streaks USING (player)
GROUP BY player
