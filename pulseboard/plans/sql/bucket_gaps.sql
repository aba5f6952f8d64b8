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
grid AS (
  SELECT log, unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day + 1 AS TIMESTAMP) - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS ts
  FROM p, (VALUES ('feed'), ('messages')) l(log)
),
counts AS (
  SELECT 'feed' AS log, time_bucket(INTERVAL 15 MINUTE, f.time) AS ts, count(*) AS n
  FROM f, p WHERE CAST(f.time AS DATE) BETWEEN p.first_day AND p.last_day GROUP BY 1, 2
  UNION ALL
  SELECT 'messages', time_bucket(INTERVAL 15 MINUTE, m.time), count(*)
  FROM m, p WHERE CAST(m.time AS DATE) BETWEEN p.first_day AND p.last_day GROUP BY 1, 2
),
full_grid AS (
  SELECT g.log, g.ts, coalesce(c.n, 0) AS rows FROM grid g LEFT JOIN counts c ON g.log = c.log AND g.ts = c.ts
),
med AS (SELECT log, quantile_cont(rows, 0.5) AS median FROM full_grid GROUP BY log)
SELECT g.log, g.ts, g.rows, med.median
FROM full_grid g JOIN med USING (log)
WHERE g.rows = 0 OR g.rows * 5 < med.median
