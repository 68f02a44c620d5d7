SELECT id,
       CASE WHEN ended_at IS NULL THEN 'no_result' WHEN first_seen IS NULL THEN 'never_live'
            ELSE 'complete' END AS state,
       * EXCLUDE (id), (epoch_us(ended_at) - epoch_us(first_seen)) / 1e6 AS seconds_to_result
FROM (
    SELECT id, count(DISTINCT created_at) FILTER (index_name = 'live_docs') AS snapshots,
           min(created_at) FILTER (index_name = 'live_docs') AS first_seen,
           max(created_at) FILTER (index_name = 'live_docs') AS last_seen,
           count(*) FILTER (index_name = 'ended_docs') AS results,
           min(created_at) FILTER (index_name = 'ended_docs') AS ended_at
    FROM {{all_indices_scan}}
    WHERE id IS NOT NULL
    GROUP BY id
)
