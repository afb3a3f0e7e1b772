-- uses: order_milestones as milestones, order_statuses
SELECT * FROM order_statuses
