-- uses: receipts as received, unmatched_receipts
SELECT r.pay_channel, date_trunc('hour', r.ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS receipts, count(*) FILTER (reason IS NULL) AS in_time,
       count(*) FILTER (reason = 'off_time') AS off_time,
       receipts - in_time - off_time AS orphaned, in_time / receipts AS match_rate
FROM received r LEFT JOIN unmatched_receipts USING (seq)
WHERE r.ts IS NOT NULL
GROUP BY r.pay_channel, window_end
