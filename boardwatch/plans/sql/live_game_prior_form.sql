WITH form AS (
    SELECT DISTINCT player, created_at, count(*) OVER so_far AS games, sum(points) OVER so_far AS points
    FROM {{seats}}
    WINDOW so_far AS (PARTITION BY player ORDER BY created_at)
)
SELECT id, live.created_at AS seen_at, white, black,
       coalesce(w.games, 0) AS white_games, coalesce(w.points, 0) AS white_points,
       w.created_at AS white_last_played,
       coalesce(b.games, 0) AS black_games, coalesce(b.points, 0) AS black_points,
       b.created_at AS black_last_played
FROM {{first_snapshots}} live
ASOF LEFT JOIN form w ON w.player = live.white AND w.created_at < live.created_at
ASOF LEFT JOIN form b ON b.player = live.black AND b.created_at < live.created_at
