WITH shown_docs AS {{ended_stream_ingest}}
SELECT panel, pos, bucket AS term, cnt,
       floor(10000 * cnt / sum(cnt) OVER (PARTITION BY panel) + 0.5) / 100 AS pct
FROM {{four_panels}}
WHERE panel IN ('openings', 'winners')
