WITH t AS (SELECT * REPLACE (CASE WHEN dimension = 'os' AND dimension_value = '0' THEN 'unknown' ELSE dimension_value END AS dimension_value)
      FROM dimension_daily),
g AS (SELECT event_date, dimension, dimension_value,
             count(DISTINCT (views, likes, messages_received, messages_sent, users_received, users_sent)) > 1 AS conflict,
             min(views) AS views, min(likes) AS likes, min(messages_received) AS messages_received, min(messages_sent) AS messages_sent, min(users_received) AS users_received, min(users_sent) AS users_sent
      FROM t GROUP BY 1, 2, 3),
dd AS (SELECT event_date, dimension, dimension_value, CASE WHEN NOT conflict THEN views END AS views, CASE WHEN NOT conflict THEN likes END AS likes, CASE WHEN NOT conflict THEN messages_received END AS messages_received, CASE WHEN NOT conflict THEN messages_sent END AS messages_sent, CASE WHEN NOT conflict THEN users_received END AS users_received, CASE WHEN NOT conflict THEN users_sent END AS users_sent FROM g),
long AS (SELECT * FROM dd UNPIVOT INCLUDE NULLS (value FOR metric IN (views, likes, messages_received, messages_sent, users_received, users_sent))),
d AS (SELECT max(event_date) AS d FROM t)
SELECT n.dimension, n.dimension_value, n.metric, n.value, w.value AS week_ago,
       CAST(n.value AS DOUBLE) / nullif(w.value, 0) - 1 AS change
FROM long n JOIN d ON n.event_date = d.d
LEFT JOIN long w
  ON w.dimension = n.dimension AND w.dimension_value = n.dimension_value AND w.metric = n.metric AND w.event_date = n.event_date - 7
