-- uses: timed_views
WITH cohorts AS (
    SELECT user_id, min(ts)::DATE AS cohort_day,
           count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_size
    FROM timed_views
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_day, ts::DATE - cohort_day AS day_offset, count(DISTINCT user_id) AS active_users,
       cohort_size, active_users / cohort_size AS retention
FROM timed_views JOIN cohorts USING (user_id)
GROUP BY cohort_day, day_offset, cohort_size
