SELECT id, count(*) AS documents,
       count(DISTINCT (speed, status, white, black, white_rating, black_rating, opening_name, winner))
           AS versions,
       first(winner ORDER BY doc_id) AS first_winner, last(winner ORDER BY doc_id) AS last_winner,
       count(DISTINCT [winner]) > 1 AS winner_disputed,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM ended_docs
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
