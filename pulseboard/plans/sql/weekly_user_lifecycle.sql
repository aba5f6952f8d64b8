WITH u AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week FROM feed_actions
  WHERE timezone('UTC', time) >= TIMESTAMP '2000-01-01' AND lower(trim(action)) IN ('view', 'like')
),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM u),
c AS (
  SELECT week_start,
         (SELECT count(*) FROM u WHERE week = week_start) AS active,
         (SELECT count(*) FROM (SELECT min(week) AS first FROM u GROUP BY user_id) WHERE first = week_start) AS new_users,
         (SELECT count(*) FROM u JOIN u AS b USING (user_id) WHERE u.week = week_start AND b.week = week_start - 7) AS retained,
         (SELECT count(*) FROM u WHERE week = week_start - 7) AS before
  FROM w
)
SELECT week_start, active, new_users, retained, active - new_users - retained AS won_back, before - retained AS lost FROM c
