WITH visits AS (
    SELECT DISTINCT user_name, (dt AT TIME ZONE 'UTC')::DATE AS visit_day FROM page_events WHERE NOT user_is_bot
), cohorts AS (
    SELECT user_name, min(visit_day) AS cohort_day FROM visits GROUP BY user_name
), followed AS (
    SELECT *, unnest(range((SELECT max(visit_day) FROM visits) - cohort_day + 1))::INTEGER AS days_later
    FROM cohorts
)
SELECT cohort_day, days_later, count(*) AS cohort_size, count(visit_day) AS active_editors,
       count(visit_day) / count(*) AS retention
FROM followed f LEFT JOIN visits v ON v.user_name = f.user_name AND visit_day = cohort_day + days_later
GROUP BY cohort_day, days_later
