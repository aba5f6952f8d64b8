WITH active AS (
    SELECT DISTINCT user_id, time::DATE AS day, 'feed' AS service FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
    UNION
    SELECT DISTINCT user_id, time::DATE, 'messages' FROM message_actions
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_day FROM active WHERE day >= DATE '2000-01-01'
),
grid AS (
    SELECT event_day, period_days, service
    FROM days, (VALUES (1), (7), (28)) AS p(period_days), (VALUES ('feed'), ('messages'), ('any')) AS s(service)
)
SELECT g.event_day, g.period_days, g.service, count(DISTINCT a.user_id) AS users
FROM grid AS g
LEFT JOIN active AS a
    ON a.day > g.event_day - g.period_days AND a.day <= g.event_day AND (g.service = 'any' OR a.service = g.service)
GROUP BY g.event_day, g.period_days, g.service
