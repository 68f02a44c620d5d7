WITH judged AS (
    SELECT outcome, predicted_label, live.id
    FROM {{first_snapshots}} live
    JOIN {{decode_predictions}} decoded ON decoded.doc_id = live.doc_id
    JOIN {{games}} game ON game.id = live.id
), cells AS (
    SELECT outcome, unnest(['black', 'draw', 'white', 'unknown']) AS predicted_label
    FROM unnest(['black', 'draw', 'white']) t(outcome)
)
SELECT outcome, predicted_label, count(id) AS games,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY outcome), 0) AS share_of_outcome,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY predicted_label), 0) AS share_of_predicted
FROM cells LEFT JOIN judged USING (outcome, predicted_label)
GROUP BY outcome, predicted_label
