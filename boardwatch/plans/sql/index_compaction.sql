SELECT index_name, created_at::DATE AS day, count(*) AS documents,
       min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM {{all_indices_scan}}
GROUP BY ALL
