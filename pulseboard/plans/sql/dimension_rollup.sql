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
),
sent AS (
  SELECT user_id, event_date, gender_label, age_band, os,
         count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
  FROM (SELECT user_id, reciever_id, CAST(time AS DATE) AS event_date, CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender_label, CASE WHEN age < 18 THEN '0 - 18' WHEN age < 35 THEN '18-35' ELSE '35+' END AS age_band, CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE 'unknown' END AS os
        FROM m, p WHERE CAST(m.time AS DATE) = p.d)
  GROUP BY user_id, event_date, gender_label, age_band, os
),
recv AS (
  SELECT reciever_id AS user_id, CAST(time AS DATE) AS event_date,
         count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m, p WHERE CAST(m.time AS DATE) = p.d AND reciever_id IS NOT NULL
  GROUP BY reciever_id, CAST(time AS DATE)
),
mud AS (
  SELECT s.user_id, s.event_date, s.gender_label, s.age_band, s.os, s.messages_sent, s.users_sent,
         coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
  FROM sent s LEFT JOIN recv r ON s.user_id = r.user_id AND s.event_date = r.event_date
),
cube AS (
  SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.event_date, b.event_date) AS event_date,
         coalesce(a.gender_label, b.gender_label) AS gender_label, coalesce(a.age_band, b.age_band) AS age_band,
         coalesce(a.os, b.os) AS os,
         coalesce(a.views, 0) AS views, coalesce(a.likes, 0) AS likes,
         coalesce(b.messages_received, 0) AS messages_received, coalesce(b.messages_sent, 0) AS messages_sent,
         coalesce(b.users_received, 0) AS users_received, coalesce(b.users_sent, 0) AS users_sent
  FROM fud a FULL OUTER JOIN mud b
    ON a.user_id = b.user_id AND a.event_date = b.event_date AND a.gender_label = b.gender_label
   AND a.age_band = b.age_band AND a.os = b.os
),
stacked AS (
  SELECT event_date, 'age' AS dimension, age_band AS dimension_value, * EXCLUDE (event_date, user_id, gender_label, age_band, os) FROM cube
  UNION ALL SELECT event_date, 'gender', gender_label, * EXCLUDE (event_date, user_id, gender_label, age_band, os) FROM cube
  UNION ALL SELECT event_date, 'os', os, * EXCLUDE (event_date, user_id, gender_label, age_band, os) FROM cube
)
SELECT event_date, dimension, dimension_value, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM stacked GROUP BY event_date, dimension, dimension_value
