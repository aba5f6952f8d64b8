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
pu AS (SELECT CAST(time AS DATE) AS event_day, user_id, count(*) AS rows_n,
              count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes FROM f GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY rows_n DESC, user_id) AS rn,
                  sum(rows_n) OVER (PARTITION BY event_day) AS total_rows FROM pu)
SELECT event_day, user_id AS top_user, rows_n AS top_rows, CAST(total_rows AS BIGINT) AS total_rows,
       CAST(rows_n AS DOUBLE) / total_rows AS share, CAST(likes AS DOUBLE) / rows_n AS top_like_rate
FROM ranked WHERE rn = 1
