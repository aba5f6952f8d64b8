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
seg AS (
  SELECT CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE 'unknown' END AS os, CASE WHEN lower(trim(source)) = 'organic' THEN 'organic' WHEN lower(trim(source)) = 'ads' OR starts_with(lower(trim(source)), 'ads?') THEN 'ads' ELSE 'unknown' END AS source, time_bucket(INTERVAL 15 MINUTE, f.time) AS ts, user_id, lower(trim(action)) AS a
  FROM f, w WHERE f.time >= w.lo AND f.time < w.hi AND lower(trim(action)) IN ('view', 'like')
),
s15 AS (
  SELECT os, source, ts, count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE a = 'view') AS views, count(*) FILTER (WHERE a = 'like') AS likes,
         CAST(count(*) FILTER (WHERE a = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE a = 'view'), 0) AS ctr
  FROM seg GROUP BY os, source, ts
),
slong AS (
  SELECT os, source, 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM s15
  UNION ALL SELECT os, source, 'views', ts, CAST(views AS DOUBLE) FROM s15
  UNION ALL SELECT os, source, 'likes', ts, CAST(likes AS DOUBLE) FROM s15
  UNION ALL SELECT os, source, 'ctr', ts, ctr FROM s15
),
q AS (
  SELECT os, source, metric, ts, value,
         CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
         CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75
  FROM slong
  WINDOW w5 AS (PARTITION BY os, source, metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
iqr AS (
  SELECT os, source, metric, ts, value,
         avg(q75 + 4 * (q75 - q25)) OVER s AS up, avg(q25 - 4 * (q75 - q25)) OVER s AS low,
         lag(value) OVER (PARTITION BY os, source, metric ORDER BY ts) AS previous,
         max(ts) OVER (PARTITION BY os, source, metric) AS newest
  FROM q
  WINDOW s AS (PARTITION BY os, source, metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT os, source, metric, ts, CAST(CASE WHEN value < low OR value > up THEN 1 ELSE 0 END AS INTEGER) AS is_alert,
       value AS current, previous, 1 - value / nullif(previous, 0) AS deviation, up, low
FROM iqr WHERE ts = newest
