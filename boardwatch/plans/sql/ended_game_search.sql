WITH words AS (
    SELECT id, white, black, opening_name, lower(unnest(list)) AS word, len(list) AS size
    FROM (
        SELECT *, regexp_extract_all(concat_ws(' ', white, black, opening_name), '[\pL\pM\p{Nd}_]+') AS list
        FROM {{games}}
    )
), corpus AS (
    SELECT count(DISTINCT id) AS games, count(*) / games AS mean_size FROM words
), held AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT *, count(*) AS times FROM words GROUP BY ALL)
), searches AS (
    SELECT search_text, unnest(regexp_extract_all(lower(search_text), '\w+')) AS word
    FROM (VALUES ('Gambit trap'), ('defence: countergambit line'), ('QUORVEX_SIMUL attack')) t(search_text)
)
SELECT search_text, id, white, black, opening_name, count(*)::INTEGER AS matched_words,
       sum(ln(1 + (games - holders + 0.5) / (holders + 0.5))
           * times / (times + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
FROM searches JOIN held USING (word), corpus
GROUP BY ALL
