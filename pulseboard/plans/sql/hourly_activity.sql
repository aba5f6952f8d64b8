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
fh AS (SELECT date_trunc('hour', time) AS hour, count(DISTINCT user_id) AS feed_users,
              count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views, count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
       FROM f, p WHERE CAST(f.time AS DATE) BETWEEN p.first_day AND p.last_day AND lower(trim(action)) IN ('view', 'like') GROUP BY 1),
mh AS (SELECT date_trunc('hour', time) AS hour, count(DISTINCT user_id) AS senders, count(reciever_id) AS messages
       FROM m, p WHERE CAST(m.time AS DATE) BETWEEN p.first_day AND p.last_day GROUP BY 1)
SELECT coalesce(fh.hour, mh.hour) AS hour, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views,
       coalesce(likes, 0) AS likes, coalesce(senders, 0) AS senders, coalesce(messages, 0) AS messages
FROM fh FULL OUTER JOIN mh ON fh.hour = mh.hour
