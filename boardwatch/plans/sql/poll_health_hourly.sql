SELECT channel, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (http_status = 200) AS ok_polls,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status NOT IN (200, 429)) AS failed,
       count(*) FILTER (http_status = 200 AND trim(coalesce(body, ''), E' \t\r\n') = '')
           AS empty_polls,
       max(gap) FILTER (http_status = 200) / 1e6 AS max_gap_seconds
FROM (
    SELECT *, epoch_us(polled_at) - epoch_us(lag(polled_at) OVER poller) AS gap
    FROM feed_polls
    WINDOW poller AS (PARTITION BY run_id, channel, http_status ORDER BY polled_at, poll_id)
)
GROUP BY ALL
