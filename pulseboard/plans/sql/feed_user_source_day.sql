WITH f AS (SELECT * REPLACE (timezone('UTC', time) AS time) FROM feed_actions),
m AS (SELECT * REPLACE (timezone('UTC', time) AS time) FROM message_actions),
span AS (
  SELECT min(t) AS first_time, max(t) AS last_time
  FROM (SELECT time AS t FROM f UNION ALL SELECT time FROM m)
  WHERE t >= TIMESTAMP '2000-01-01'
),
p AS (
  SELECT CAST(first_time AS DATE) AS first_day,
         CAST(last_time AS DATE) AS d,
         CAST(last_time AS DATE) AS last_day,
         time_bucket(INTERVAL 15 MINUTE, last_time) + INTERVAL 15 MINUTE AS as_of
  FROM span
),
w AS (
  SELECT CAST(CAST(as_of AS DATE) - 1 AS TIMESTAMP) AS lo, time_bucket(INTERVAL 15 MINUTE, as_of) AS hi FROM p
)
SELECT user_id, CAST(time AS DATE) AS event_date, source,
       count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views, count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes,
       CAST(count(*) FILTER (WHERE lower(trim(action)) = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE lower(trim(action)) = 'view'), 0) AS ctr
FROM f WHERE lower(trim(action)) IN ('view', 'like')
GROUP BY user_id, CAST(time AS DATE), source
