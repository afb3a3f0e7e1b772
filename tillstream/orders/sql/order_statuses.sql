-- The status of each row of a table named milestones.
SELECT * EXCLUDE (create_ts, pay_ts),
       CASE WHEN pay_ts IS NULL THEN 'timeout'
            WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'paid'
            ELSE 'paid_late' END AS status,
       create_ts, pay_ts, create_ts + INTERVAL 900 SECOND AS deadline,
       CASE status WHEN 'paid' THEN 'payed successfully'
                   WHEN 'paid_late' THEN 'payed but already timeout'
                   WHEN 'timeout' THEN 'order timeout'
                   ELSE 'payed but not found create log' END AS msg
FROM milestones
