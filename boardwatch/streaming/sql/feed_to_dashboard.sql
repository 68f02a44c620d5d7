WITH shown_docs AS (
    SELECT white_rating, black_rating, opening_name, winner FROM {{ended_game_collect}}
    UNION ALL
    SELECT white_rating, black_rating, NULL, NULL FROM {{live_feed_collect}}
)
SELECT * FROM {{four_panels}}
