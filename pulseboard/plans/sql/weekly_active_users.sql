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
ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS event_day FROM f
        WHERE time >= TIMESTAMP '2000-01-01' AND lower(trim(action)) IN ('view', 'like')),
fd AS (SELECT user_id, min(event_day) AS first_day FROM ud GROUP BY user_id),
days AS (SELECT CAST(first_day + CAST(i AS INTEGER) AS DATE) AS event_day FROM p, range(0, last_day - first_day + 1) t(i)),
agg AS (
  SELECT days.event_day,
         count(DISTINCT ud.user_id) FILTER (WHERE ud.event_day = days.event_day) AS dau,
         count(DISTINCT ud.user_id) AS wau
  FROM days LEFT JOIN ud ON ud.event_day BETWEEN days.event_day - 6 AND days.event_day
  GROUP BY days.event_day
)
SELECT event_day, dau, wau, CAST(dau AS DOUBLE) / nullif(wau, 0) AS stickiness FROM agg
