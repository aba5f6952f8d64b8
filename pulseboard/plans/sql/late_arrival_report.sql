WITH deliveries AS (
    SELECT 'feed' AS log, time, received_at FROM feed_deliveries WHERE lower(trim(action)) IN ('view', 'like')
    UNION ALL
    SELECT 'messages', time, received_at FROM message_deliveries
),
delays AS (
    SELECT log, time::DATE AS event_date,
           epoch_us(received_at - (time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE)) / 1e6 AS delay
    FROM deliveries
    WHERE time >= TIMESTAMP '2000-01-01'
)
SELECT log, event_date, count(*) AS events, count(*) FILTER (delay >= 0) AS late_events,
       median(delay) FILTER (delay >= 0) AS median_delay, max(delay) FILTER (delay >= 0) AS max_delay
FROM delays
GROUP BY log, event_date
