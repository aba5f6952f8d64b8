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
fu AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS event_day FROM f, p
       WHERE CAST(f.time AS DATE) BETWEEN p.first_day AND p.last_day AND lower(trim(action)) IN ('view', 'like')),
mu AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS event_day FROM m, p
       WHERE CAST(m.time AS DATE) BETWEEN p.first_day AND p.last_day),
j AS (SELECT coalesce(fu.event_day, mu.event_day) AS event_day, fu.user_id IS NOT NULL AS in_feed, mu.user_id IS NOT NULL AS in_mess
      FROM fu FULL OUTER JOIN mu ON fu.user_id = mu.user_id AND fu.event_day = mu.event_day)
SELECT event_day, count(*) FILTER (WHERE in_feed AND NOT in_mess) AS feed_only,
       count(*) FILTER (WHERE in_mess AND NOT in_feed) AS messages_only,
       count(*) FILTER (WHERE in_feed AND in_mess) AS both, count(*) AS total
FROM j GROUP BY event_day
