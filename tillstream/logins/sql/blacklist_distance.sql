-- uses: address_use, blacklist_warnings
WITH RECURSIVE reached(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0::BIGINT, user_id FROM blacklist_warnings
    UNION ALL
    SELECT other.user_id, min(frontier.hops) + 1, min(frontier.source_user_id)
    FROM reached frontier
    JOIN address_use own ON own.user_id = frontier.user_id
    JOIN address_use other ON other.ip = own.ip
    WHERE other.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY other.user_id
)
SELECT * FROM reached
