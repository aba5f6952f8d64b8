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
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, m.time) AS ts, user_id, reciever_id
  FROM m, w WHERE m.time >= w.lo AND m.time < w.hi
),
m15 AS (
  SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm,
         count(DISTINCT user_id) AS users_mess, count(reciever_id) AS sent_messages
  FROM mb GROUP BY ts
)
SELECT * FROM m15
