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
),
rows AS (SELECT CAST(time AS DATE) AS event_day, CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE 'unknown' END AS k, user_id, lower(trim(action)) AS a
         FROM f, p WHERE CAST(f.time AS DATE) BETWEEN p.first_day AND p.last_day AND lower(trim(action)) IN ('view', 'like'))
SELECT event_day, k AS os, count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE a = 'view') AS views, count(*) FILTER (WHERE a = 'like') AS likes,
       CAST(count(*) FILTER (WHERE a = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE a = 'view'), 0) AS ctr
FROM rows GROUP BY event_day, k
