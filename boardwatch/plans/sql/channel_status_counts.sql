SELECT channel, speed, status, count(*) AS sightings, count(DISTINCT id) AS games,
       count(DISTINCT poll_id) AS polls
FROM {{sightings}}
GROUP BY ALL
