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
fc AS (SELECT CAST(time AS DATE) AS event_date, count(*) AS n FROM f GROUP BY ALL),
mc AS (SELECT CAST(time AS DATE) AS event_date, count(*) AS n FROM m GROUP BY ALL),
fg AS (SELECT CAST(time AS DATE) AS event_date, count(*) AS distinct_rows
       FROM (SELECT DISTINCT user_id, time, action, gender, age, os, source FROM f) GROUP BY 1),
mg AS (SELECT CAST(time AS DATE) AS event_date, count(*) AS distinct_rows
       FROM (SELECT DISTINCT user_id, reciever_id, time, gender, age, os FROM m) GROUP BY 1)
SELECT 'feed' AS log, event_date, CAST(n AS BIGINT) AS rows, distinct_rows, n - distinct_rows AS extra_copies FROM fc JOIN fg USING (event_date)
UNION ALL
SELECT 'messages', event_date, n, distinct_rows, n - distinct_rows FROM mc JOIN mg USING (event_date)
