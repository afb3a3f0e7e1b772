-- uses: order_cases as milestones, order_statuses
SELECT * FROM order_statuses
