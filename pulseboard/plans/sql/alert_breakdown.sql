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
  SELECT time_bucket(INTERVAL 15 MINUTE, f.time) AS bucket, lower(trim(action)) || 's' AS action,
         CASE WHEN age < 18 THEN '0 - 18' WHEN age < 35 THEN '18-35' ELSE '35+' END AS age,
         CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender,
         CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE 'unknown' END AS os,
         CASE WHEN lower(trim(source)) = 'organic' THEN 'organic'
              WHEN lower(trim(source)) = 'ads' OR starts_with(lower(trim(source)), 'ads?') THEN 'ads' ELSE 'unknown' END AS source
  FROM f, w WHERE f.time >= w.lo AND f.time < w.hi AND lower(trim(action)) IN ('view', 'like')
),
t AS (SELECT max(bucket) AS ts, (SELECT max(bucket) FROM b WHERE bucket < (SELECT max(bucket) FROM b)) AS previous_ts FROM b),
e AS (
  SELECT b.*, t.* FROM b, t WHERE bucket IN (ts, previous_ts) AND previous_ts IS NOT NULL
),
l AS (UNPIVOT e ON age, gender, os, source INTO NAME dimension VALUE dimension_value),
c AS (
  SELECT metric, dimension, dimension_value, ts, previous_ts,
         count(*) FILTER (WHERE bucket = ts AND action = metric) AS current,
         count(*) FILTER (WHERE bucket = previous_ts AND action = metric) AS previous
  FROM l, (VALUES ('views'), ('likes')) AS metrics(metric) GROUP BY ALL
)
SELECT *, current - previous AS change,
       (current - previous) / nullif(sum(current - previous) OVER (PARTITION BY metric, dimension), 0)::DOUBLE AS share
FROM c
