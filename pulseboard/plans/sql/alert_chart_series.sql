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
),
q AS (
  SELECT metric, ts, value,
         CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
         CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75
  FROM flong
  WINDOW w5 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
iqr AS (
  SELECT metric, ts, value, q25, q75,
         avg(q75 + 4 * (q75 - q25)) OVER s AS up,
         avg(q25 - 4 * (q75 - q25)) OVER s AS low
  FROM q
  WINDOW s AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
),
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, m.time) AS ts, user_id, reciever_id
  FROM m, w WHERE m.time >= w.lo AND m.time < w.hi
),
m15 AS (
  SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm,
         count(DISTINCT user_id) AS users_mess, count(reciever_id) AS sent_messages
  FROM mb GROUP BY ts
),
mlong AS (
  SELECT 'users_mess' AS metric, ts, date, hm, CAST(users_mess AS DOUBLE) AS value FROM m15
  UNION ALL SELECT 'sent_messages', ts, date, hm, CAST(sent_messages AS DOUBLE) FROM m15
),
r AS (
  SELECT metric, ts, value,
         CASE WHEN count(value) OVER w2 = 2 THEN avg(value) OVER w2 END AS rolling,
         CASE WHEN ts < max(ts) OVER (PARTITION BY metric) THEN value END AS but_last
  FROM mlong
  WINDOW w2 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
),
r2 AS (SELECT *, stddev_samp(but_last) OVER (PARTITION BY metric) AS s FROM r),
sig AS (
  SELECT metric, ts, value, rolling,
         avg(rolling + s) OVER sm AS up,
         avg(rolling - s) OVER sm AS low
  FROM r2
  WINDOW sm AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
),
bandrows AS (SELECT metric, ts, value, up, low FROM iqr UNION ALL SELECT metric, ts, value, up, low FROM sig)
SELECT metric, ts, 'value' AS series, value AS y FROM bandrows
UNION ALL SELECT metric, ts, 'up', up FROM bandrows
UNION ALL SELECT metric, ts, 'low', low FROM bandrows
