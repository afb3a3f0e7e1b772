-- uses: address_use
WITH RECURSIVE rings(user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM address_use
    UNION ALL
    SELECT other.user_id, min(changed.ring_id)
    FROM rings changed
    JOIN address_use own ON own.user_id = changed.user_id
    JOIN address_use other ON other.ip = own.ip
    JOIN recurring.rings known ON known.user_id = other.user_id
    WHERE changed.ring_id < known.ring_id
    GROUP BY other.user_id
),
totals AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, count(DISTINCT ip) AS ring_ips
    FROM rings JOIN address_use USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_size, ring_ips FROM rings JOIN totals USING (ring_id)
