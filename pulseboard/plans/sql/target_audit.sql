WITH t AS (SELECT * REPLACE (CASE WHEN dimension = 'os' AND dimension_value = '0' THEN 'unknown' ELSE dimension_value END AS dimension_value)
      FROM dimension_daily),
k AS (SELECT event_date, dimension, dimension_value, count(*) AS copies,
             count(DISTINCT (views, likes, messages_received, messages_sent, users_received, users_sent)) > 1 AS conflict FROM t GROUP BY 1, 2, 3),
pd AS (SELECT event_date, sum(copies) AS rows, count(*) AS keys, bool_or(conflict) AS any_conflict FROM k GROUP BY 1),
dt AS (SELECT event_date, dimension, sum(views) AS views, sum(likes) AS likes, sum(messages_received) AS messages_received, sum(messages_sent) AS messages_sent, sum(users_received) AS users_received, sum(users_sent) AS users_sent FROM t GROUP BY 1, 2),
bal AS (SELECT event_date, count(*) AS dims, count(DISTINCT views) AS n_views, count(DISTINCT likes) AS n_likes, count(DISTINCT messages_received) AS n_messages_received, count(DISTINCT messages_sent) AS n_messages_sent, count(DISTINCT users_received) AS n_users_received, count(DISTINCT users_sent) AS n_users_sent FROM dt GROUP BY 1),
cal AS (SELECT CAST(lo + CAST(i AS INTEGER) AS DATE) AS event_date FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM t), range(0, hi - lo + 1) r(i))
SELECT cal.event_date, CAST(coalesce(rows, 0) AS BIGINT) AS rows, coalesce(keys, 0) AS keys,
       CASE WHEN coalesce(rows, 0) = 0 THEN 'missing'
            WHEN any_conflict THEN 'conflict'
            WHEN rows > keys THEN 'duplicate'
            WHEN dims < 3 OR n_views > 1 OR n_likes > 1 OR n_messages_received > 1 OR n_messages_sent > 1 OR n_users_received > 1 OR n_users_sent > 1 THEN 'unbalanced'
            ELSE 'ok' END AS status
FROM cal LEFT JOIN pd USING (event_date) LEFT JOIN bal USING (event_date)
