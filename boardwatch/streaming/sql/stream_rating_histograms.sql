WITH shown_docs AS {{decoded_messages}}, spans AS (
    SELECT unnest(['white', 'black']) AS side,
           unnest([max(white_rating)::BIGINT - min(white_rating),
                   max(black_rating)::BIGINT - min(black_rating)]) AS span
    FROM shown_docs
)
SELECT side, bucket::BIGINT AS bin_start,
       (SELECT min(width) FROM {{bin_widths}} WHERE width * 100 >= span) AS width, cnt
FROM {{four_panels}} JOIN spans ON panel = side || '_rating'
