WITH ratings AS (
    SELECT panel_id, bin_width,
           if(field_name = 'white_rating', white_rating, black_rating)::BIGINT AS rating
    FROM {{panel_documents}}
    WHERE kind = 'histogram' AND field_name IN ('white_rating', 'black_rating')
      AND rating IS NOT NULL
), ranges AS (
    SELECT *,
           if(bin_width > 0, bin_width,
              (SELECT min(width) FROM {{bin_widths}} WHERE width * 100 >= hi - lo)) AS width
    FROM (SELECT panel_id, bin_width, min(rating) AS lo, max(rating) AS hi FROM ratings GROUP BY ALL)
), bins AS (
    SELECT panel_id,
           unnest(generate_series(floor(lo / width)::BIGINT * width, hi, width)) AS bin_start, width
    FROM ranges
), occupied AS (
    SELECT panel_id, floor(rating / width)::BIGINT * width AS bin_start, count(*) AS cnt
    FROM ratings JOIN ranges USING (panel_id)
    GROUP BY ALL
)
SELECT * FROM bins LEFT JOIN occupied USING (panel_id, bin_start)
