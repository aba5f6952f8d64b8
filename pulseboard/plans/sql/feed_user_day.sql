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
fud AS (
  SELECT user_id, CAST(time AS DATE) AS event_date, gender_label, age_band, os,
         count(*) FILTER (WHERE a = 'view') AS views, count(*) FILTER (WHERE a = 'like') AS likes
  FROM (SELECT user_id, time, CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender_label, CASE WHEN age < 18 THEN '0 - 18' WHEN age < 35 THEN '18-35' ELSE '35+' END AS age_band, CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE 'unknown' END AS os, lower(trim(action)) AS a
        FROM f, p WHERE CAST(f.time AS DATE) = p.d AND lower(trim(action)) IN ('view', 'like'))
  GROUP BY user_id, CAST(time AS DATE), gender_label, age_band, os
)
SELECT * FROM fud
