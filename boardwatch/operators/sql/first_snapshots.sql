-- Each live game's earliest document.
SELECT *
FROM live_docs
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, doc_id) = 1
