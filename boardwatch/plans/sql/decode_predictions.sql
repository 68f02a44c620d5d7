SELECT doc_id, id, prediction,
       CASE prediction WHEN 0 THEN 'black' WHEN 1 THEN 'draw' WHEN 2 THEN 'white' ELSE 'unknown' END
           AS predicted_label,
       CASE predicted_label WHEN 'white' THEN white WHEN 'black' THEN black END AS favourite
FROM live_docs
