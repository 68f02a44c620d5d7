SELECT live.created_at::DATE AS day, live.speed, count(*) AS predictions, count(outcome) AS judged,
       count(*) FILTER (predicted_label = outcome) AS correct,
       correct / nullif(judged, 0) AS accuracy,
       count(*) FILTER (if(live.black_rating > live.white_rating, 'black', 'white') = outcome)
           / nullif(judged, 0) AS baseline_accuracy
FROM live_docs live
JOIN {{decode_predictions}} decoded ON decoded.doc_id = live.doc_id
LEFT JOIN {{games}} game ON game.id = live.id
GROUP BY 1, 2
