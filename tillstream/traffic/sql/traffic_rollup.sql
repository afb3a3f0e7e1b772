-- uses: behaviors
SELECT grain,
       CASE grain WHEN 'hour' THEN date_trunc('hour', ts)
                  WHEN 'day' THEN date_trunc('day', ts) END AS period_start,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS uv,
       count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM behaviors)
WHERE ts IS NOT NULL AND behavior IN ('pv', 'buy')
GROUP BY grain, period_start
