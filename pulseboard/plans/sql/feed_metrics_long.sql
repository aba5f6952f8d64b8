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
b AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, f.time) AS ts, user_id, lower(trim(action)) AS a
  FROM f, w WHERE f.time >= w.lo AND f.time < w.hi AND lower(trim(action)) IN ('view', 'like')
),
f15 AS (
  SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE a = 'view') AS views, count(*) FILTER (WHERE a = 'like') AS likes,
         CAST(count(*) FILTER (WHERE a = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE a = 'view'), 0) AS ctr
  FROM b GROUP BY ts
),
flong AS (
  SELECT 'users_feed' AS metric, ts, date, hm, CAST(users_feed AS DOUBLE) AS value FROM f15
  UNION ALL SELECT 'views', ts, date, hm, CAST(views AS DOUBLE) FROM f15
  UNION ALL SELECT 'likes', ts, date, hm, CAST(likes AS DOUBLE) FROM f15
  UNION ALL SELECT 'ctr', ts, date, hm, ctr FROM f15
)
SELECT * FROM flong
