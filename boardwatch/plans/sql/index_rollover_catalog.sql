WITH docs AS (
    SELECT name || if(created_at < '2024-04-08', strftime(date_trunc('week', created_at), '_%Y_%m_%d'), '')
               AS index_name,
           id, created_at
    FROM (SELECT 'ended_docs' AS name, id, created_at FROM ended_docs
          UNION ALL
          SELECT 'live_docs', id, created_at FROM live_docs)
), patterns AS (
    SELECT DISTINCT index_pattern FROM panel_defs WHERE index_pattern IS NOT NULL
), covered AS (
    SELECT *
    FROM patterns
    JOIN (SELECT DISTINCT index_name FROM docs)
      ON regexp_full_match(index_name, replace(regexp_escape(index_pattern), '\*', '.*'))
    JOIN docs USING (index_name)
)
SELECT index_pattern, index_name, count(*) AS documents, count(DISTINCT id) AS games,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM covered
GROUP BY index_pattern, index_name
UNION ALL
SELECT index_pattern, NULL, count(created_at), count(DISTINCT id), min(created_at), max(created_at)
FROM patterns LEFT JOIN covered USING (index_pattern)
GROUP BY index_pattern
