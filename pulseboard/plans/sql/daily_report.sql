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
days AS (SELECT CAST(d - 6 + CAST(i AS INTEGER) AS DATE) AS event_day FROM p, range(7) t(i)),
stats AS (
  SELECT CAST(time AS DATE) AS event_day, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views, count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
  FROM f, p WHERE CAST(f.time AS DATE) BETWEEN p.d - 6 AND p.d AND lower(trim(action)) IN ('view', 'like')
  GROUP BY CAST(time AS DATE)
),
dr AS (
  SELECT days.event_day, strftime(days.event_day, '%m-%d') AS day_label,
         coalesce(dau, 0) AS dau, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
         CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr
  FROM days LEFT JOIN stats USING (event_day)
)
SELECT * FROM dr
