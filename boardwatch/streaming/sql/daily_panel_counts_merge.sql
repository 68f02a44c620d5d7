SELECT created_at::DATE AS day, speed, opening_name, winner, count(*) AS documents,
       max(doc_id) AS last_doc_id
FROM ended_docs
GROUP BY ALL
