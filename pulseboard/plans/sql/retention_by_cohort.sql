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
last AS (SELECT max(event_day) AS last_day FROM ud),
cohorts AS (SELECT first_day AS cohort_day, count(*) AS cohort_size FROM fd GROUP BY first_day),
grid AS (SELECT cohort_day, cohort_size, CAST(k AS INTEGER) AS k FROM cohorts, last, range(0, last_day - cohort_day + 1) t(k)),
ret AS (SELECT first_day AS cohort_day, CAST(event_day - first_day AS INTEGER) AS k, count(*) AS retained
        FROM ud JOIN fd USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_day, g.k, g.cohort_size, coalesce(r.retained, 0) AS retained,
       CAST(coalesce(r.retained, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN ret r USING (cohort_day, k)
