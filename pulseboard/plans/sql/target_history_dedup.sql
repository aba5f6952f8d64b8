WITH t AS (SELECT * REPLACE (CASE WHEN dimension = 'os' AND dimension_value = '0' THEN 'unknown' ELSE dimension_value END AS dimension_value)
      FROM dimension_daily),
g AS (SELECT event_date, dimension, dimension_value, count(*) AS copies,
             (count(DISTINCT (views, likes, messages_received, messages_sent, users_received, users_sent)) > 1) AS conflict,
             min(views) AS views, min(likes) AS likes, min(messages_received) AS messages_received,
             min(messages_sent) AS messages_sent, min(users_received) AS users_received, min(users_sent) AS users_sent
      FROM t GROUP BY 1, 2, 3)
SELECT event_date, dimension, dimension_value, copies, conflict,
       CASE WHEN NOT conflict THEN views END AS views, CASE WHEN NOT conflict THEN likes END AS likes,
       CASE WHEN NOT conflict THEN messages_received END AS messages_received,
       CASE WHEN NOT conflict THEN messages_sent END AS messages_sent,
       CASE WHEN NOT conflict THEN users_received END AS users_received,
       CASE WHEN NOT conflict THEN users_sent END AS users_sent
FROM g
