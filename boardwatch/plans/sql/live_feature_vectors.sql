WITH entries AS {{label_and_rating_index}}
SELECT doc_id,
       [coalesce(w.idx, (SELECT count(DISTINCT white_rating) FROM training_games)),
        coalesce(b.idx, (SELECT count(DISTINCT black_rating) FROM training_games))]::DOUBLE[]
           AS features,
       w.idx IS NULL AS white_unseen, b.idx IS NULL AS black_unseen
FROM live_docs
LEFT JOIN entries w ON w.column_name = 'white_rating' AND w.term = white_rating::VARCHAR
LEFT JOIN entries b ON b.column_name = 'black_rating' AND b.term = black_rating::VARCHAR
