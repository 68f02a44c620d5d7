-- Each game's latest result.
SELECT *,
       CASE WHEN winner IN ('white', 'black') THEN winner ELSE 'draw' END AS outcome,
       string_split(opening_name, ':')[1] AS family
FROM ended_docs
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_id DESC) = 1
