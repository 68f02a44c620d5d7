WITH played AS (
    SELECT winner, regexp_extract_all(moves, '[^ ]+') AS list
    FROM game_exports
    WHERE id IS NOT NULL AND status <> 'started'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, export_id DESC) = 1
), lines AS (
    SELECT array_to_string(list[:ply], ' ') AS line, ply::INTEGER AS ply, list[ply] AS last_move,
           count(*) AS games,
           count(*) FILTER (winner = 'white') AS white_wins,
           count(*) FILTER (winner = 'black') AS black_wins
    FROM (SELECT *, generate_subscripts(list, 1) AS ply FROM played)
    GROUP BY ALL
)
SELECT *, games - white_wins - black_wins AS draws,
       games / sum(games) OVER (PARTITION BY line[:length(line) - length(last_move)]) AS share
FROM lines
QUALIFY games >= 2
