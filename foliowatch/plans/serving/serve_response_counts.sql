WITH asked AS (
    SELECT request_id, endpoint, user_name, domain, coalesce(row_limit, 100) AS at_most,
           coalesce(from_ts, requested_at - INTERVAL 24 HOUR) AS earliest, coalesce(to_ts, requested_at) AS latest,
           time_bucket(INTERVAL 1 HOUR, requested_at) AS this_hour, coalesce(hours_back, 6) AS hour_count,
           coalesce(min_pages, 5) AS at_least
    FROM read_requests
), accounts AS (
    SELECT count(*) AS pages FROM page_events GROUP BY user_name
), counted AS (
    SELECT request_id, endpoint,
           least(at_most, (SELECT count(*) FROM page_events e WHERE e.user_name = a.user_name)) AS result_count
    FROM asked a
    WHERE endpoint = 'user_pages' AND user_name IS NOT NULL AND at_most BETWEEN 1 AND 1000
    UNION ALL
    SELECT request_id, endpoint,
           least(at_most, (SELECT count(DISTINCT (dt, page_id)) FROM page_creations c
                           WHERE c.domain = a.domain AND page_id IS NOT NULL AND dt BETWEEN earliest AND latest))
    FROM asked a
    WHERE endpoint = 'domain_pages' AND domain IS NOT NULL AND at_most BETWEEN 1 AND 1000 AND earliest < latest
    UNION ALL
    SELECT request_id, endpoint,
           (SELECT count(DISTINCT time_bucket(INTERVAL 1 HOUR, dt)) FROM page_events e
            WHERE e.domain = a.domain AND dt >= this_hour - to_hours(hour_count) AND dt < this_hour)
    FROM asked a
    WHERE endpoint = 'hourly_report' AND domain IS NOT NULL AND hour_count BETWEEN 1 AND 168
    UNION ALL
    SELECT request_id, endpoint, (SELECT count(*) FROM accounts WHERE pages >= greatest(at_least, 5))
    FROM asked
    WHERE endpoint = 'editor_patterns' AND at_least >= 1
)
SELECT request_id, endpoint, CASE WHEN result_count = 0 THEN 404 ELSE 200 END AS status, result_count
FROM counted
