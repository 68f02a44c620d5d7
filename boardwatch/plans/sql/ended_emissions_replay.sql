WITH ended AS (
    SELECT *, lag(exported_at) OVER (PARTITION BY id ORDER BY exported_at, export_id) AS released_at
    FROM {{flat_exports}}
    WHERE status <> 'started'
), emitted AS (
    SELECT e.id, export_id, exported_at, min(polled_at) AS tracked_since, e.status, winner
    FROM ended e
    JOIN {{sightings}} s
      ON s.id = e.id AND polled_at <= exported_at AND coalesce(polled_at > released_at, true)
    GROUP BY ALL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY exported_at, export_id)::INT AS emission_no,
       * EXCLUDE (id)
FROM emitted
