SELECT *, count(*) OVER same AS copies
FROM live_docs
WINDOW same AS (PARTITION BY created_at, id, speed, white, black, white_rating, black_rating)
QUALIFY doc_id = max(doc_id) OVER same
