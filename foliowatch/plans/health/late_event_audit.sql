WITH clocked AS (
    SELECT domain, dt, max(dt) OVER (ORDER BY arrival_seq) AS newest FROM page_creations WHERE dt IS NOT NULL
)
SELECT domain, allowance_minutes, count(*) AS total_rows,
       count(*) FILTER (newest > dt + to_minutes(allowance_minutes)) AS late_rows,
       late_rows / total_rows AS late_share
FROM (SELECT *, unnest([1, 2, 10, 60]) AS allowance_minutes FROM clocked)
GROUP BY domain, allowance_minutes
