WITH players AS (
    SELECT player, count(DISTINCT id) AS games FROM {{seats}} GROUP BY player
), pairs AS (
    SELECT player, opponent, count(*) AS games, count(*) FILTER (points = 1) AS wins,
           count(*) FILTER (points = 0) AS losses
    FROM {{seats}}
    WHERE player <> opponent
    GROUP BY ALL
)
SELECT message_id, id, white, black, coalesce(w.games, 0) AS white_games,
       coalesce(b.games, 0) AS black_games, coalesce(p.games, 0) AS meetings,
       coalesce(wins, 0) AS white_player_wins, coalesce(losses, 0) AS black_player_wins
FROM {{decoded_messages}}
LEFT JOIN players w ON w.player = white
LEFT JOIN players b ON b.player = black
LEFT JOIN pairs p ON p.player = white AND p.opponent = black
WHERE topic = 'real_time'
