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
pr AS (SELECT CAST(time AS DATE) AS event_day, reciever_id AS user_id, count(*) AS messages_received,
              count(DISTINCT m.user_id) AS users_received
       FROM m, p WHERE CAST(m.time AS DATE) BETWEEN p.first_day AND p.last_day AND reciever_id IS NOT NULL
       GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY messages_received DESC, user_id) AS rank FROM pr)
SELECT event_day, CAST(rank AS INTEGER) AS rank, user_id, messages_received, users_received FROM rk WHERE rank <= 10
