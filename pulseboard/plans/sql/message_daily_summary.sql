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
d AS (SELECT CAST(time AS DATE) AS event_day, user_id, reciever_id FROM m),
tot AS (SELECT event_day, count(reciever_id) AS messages, count(DISTINCT user_id) AS senders,
               count(DISTINCT reciever_id) AS receivers,
               count(*) FILTER (WHERE reciever_id = user_id) AS self_messages,
               count(*) FILTER (WHERE reciever_id IS NULL) AS null_receivers
        FROM d GROUP BY event_day),
pr AS (SELECT DISTINCT event_day, user_id, reciever_id FROM d WHERE reciever_id IS NOT NULL AND reciever_id <> user_id),
pairs AS (SELECT event_day, count(*) AS pairs FROM pr GROUP BY event_day),
mut AS (SELECT a.event_day, count(*) AS mutual_pairs FROM pr a JOIN pr b
          ON a.event_day = b.event_day AND a.user_id = b.reciever_id AND a.reciever_id = b.user_id
        WHERE a.user_id < a.reciever_id GROUP BY a.event_day)
SELECT tot.event_day, messages, senders, receivers, coalesce(pairs, 0) AS pairs, coalesce(mutual_pairs, 0) AS mutual_pairs,
       self_messages, null_receivers
FROM tot LEFT JOIN pairs USING (event_day) LEFT JOIN mut USING (event_day)
