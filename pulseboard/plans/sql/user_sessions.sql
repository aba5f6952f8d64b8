WITH f AS (SELECT * REPLACE (timezone('UTC', time) AS time) FROM feed_actions),
m AS (SELECT * REPLACE (timezone('UTC', time) AS time) FROM message_actions),
e AS (
  SELECT user_id, time, lower(trim(action)) AS kind FROM f WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT user_id, time, 'message' FROM m
),
p AS (
  SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS before FROM e WHERE time >= TIMESTAMP '2000-01-01'
),
s AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR time - before >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY time) AS visit
  FROM p
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) FILTER (WHERE kind = 'view') AS views,
       count(*) FILTER (WHERE kind = 'like') AS likes, count(*) FILTER (WHERE kind = 'message') AS messages
FROM s GROUP BY user_id, visit
