-- uses: order_status_backfill
SELECT at_ts, count(*) AS open_orders, count(*) FILTER (status <> 'paid') AS will_time_out
FROM (
    SELECT *, date_trunc('minute', create_ts) + unnest(range(17)) * INTERVAL 1 MINUTE AS at_ts
    FROM order_status_backfill
)
WHERE at_ts >= create_ts AND at_ts < least(pay_ts, deadline)
GROUP BY at_ts
