WITH e AS (
  SELECT user_id, timezone('UTC', time) AS time, gender, age, os, source, lower(trim(action)) AS kind
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL
  SELECT user_id, timezone('UTC', time), gender, age, os, NULL, CASE WHEN reciever_id IS NOT NULL THEN 'message' END
  FROM message_actions
),
n AS (
  SELECT * REPLACE (
    CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' END AS os,
    CASE WHEN lower(trim(source)) = 'organic' THEN 'organic'
         WHEN lower(trim(source)) = 'ads' OR starts_with(lower(trim(source)), 'ads?') THEN 'ads' END AS source)
  FROM e WHERE time >= TIMESTAMP '2000-01-01'
)
SELECT user_id,
       first(gender ORDER BY time DESC, gender) FILTER (WHERE gender IS NOT NULL) AS gender,
       first(age ORDER BY time DESC, age) FILTER (WHERE age IS NOT NULL) AS age,
       first(os ORDER BY time DESC, os) FILTER (WHERE os IS NOT NULL) AS os,
       first(source ORDER BY time DESC, source) FILTER (WHERE source IS NOT NULL) AS source,
       min(time) AS first_seen, max(time) AS last_seen, count(*) FILTER (WHERE kind = 'view') AS views,
       count(*) FILTER (WHERE kind = 'like') AS likes, count(*) FILTER (WHERE kind = 'message') AS messages
FROM n GROUP BY user_id
