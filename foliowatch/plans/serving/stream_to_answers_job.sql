WITH by_user AS (
    FROM (FROM page_events UNION ALL BY NAME FROM page_creations)
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY arrival_seq IS NULL, arrival_seq DESC) = 1
), by_id AS (
    FROM page_creations
    WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY arrival_seq DESC) = 1
), by_domain AS (
    FROM page_creations
    WHERE domain IS NOT NULL AND dt IS NOT NULL AND page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, dt, page_id ORDER BY arrival_seq DESC) = 1
), asked AS (
    SELECT *, coalesce(row_limit, 100) AS at_most, coalesce(hours_back, 6) AS hour_count,
           coalesce(from_ts, requested_at - INTERVAL 24 HOUR) AS earliest, coalesce(to_ts, requested_at) AS latest,
           time_bucket(INTERVAL 1 HOUR, requested_at) AS this_hour, coalesce(min_pages, 5) AS at_least
    FROM read_requests
    WHERE CASE endpoint
        WHEN 'domains' THEN true
        WHEN 'user_pages' THEN user_name IS NOT NULL AND at_most BETWEEN 1 AND 1000
        WHEN 'page' THEN regexp_full_match(page_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        WHEN 'domain_pages' THEN domain IS NOT NULL AND at_most BETWEEN 1 AND 1000 AND earliest < latest
        WHEN 'hourly_report' THEN domain IS NOT NULL AND hour_count BETWEEN 1 AND 168
        WHEN 'editor_patterns' THEN at_least >= 1 END
), lists AS (
    SELECT request_id, list(e.page_id ORDER BY dt DESC)[:at_most] AS page_ids
    FROM asked JOIN by_user e USING (user_name) WHERE endpoint = 'user_pages' GROUP BY request_id, at_most
    UNION ALL
    SELECT request_id, [p.page_id] FROM asked a JOIN by_id p ON p.page_id = lower(a.page_id) WHERE endpoint = 'page'
    UNION ALL
    SELECT request_id, list(p.page_id ORDER BY dt DESC, p.page_id)[:at_most]
    FROM asked JOIN by_domain p USING (domain)
    WHERE endpoint = 'domain_pages' AND dt BETWEEN earliest AND latest
    GROUP BY request_id, at_most
), busy_minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, dt) AS minute_start, count(DISTINCT domain) AS domains, count(*) AS pages
    FROM page_creations WHERE domain IS NOT NULL GROUP BY ALL
), totals (request_id, found, pages) AS (
    SELECT request_id, arg_min(domains, minute_start), arg_min(pages, minute_start)
    FROM asked JOIN busy_minutes ON minute_start IN (this_hour - INTERVAL 1 HOUR, this_hour)
    WHERE endpoint = 'domains' GROUP BY ALL
    UNION ALL
    SELECT request_id, count(DISTINCT time_bucket(INTERVAL 1 HOUR, dt)), count(*)
    FROM asked JOIN by_user USING (domain)
    WHERE endpoint = 'hourly_report' AND dt >= this_hour - to_hours(hour_count) AND dt < this_hour
      AND dt < (SELECT time_bucket(INTERVAL 1 HOUR, max(dt)) FROM by_user)
    GROUP BY ALL
    UNION ALL
    SELECT request_id, count(*), sum(pages)::BIGINT
    FROM asked JOIN (SELECT count(*) AS pages FROM by_user GROUP BY user_name) ON pages >= greatest(at_least, 5)
    WHERE endpoint = 'editor_patterns' GROUP BY ALL
    UNION ALL
    SELECT request_id, len(page_ids), len(page_ids) FROM lists
)
SELECT request_id, endpoint, if(found > 0 OR endpoint = 'domains', 200, 404) AS status,
       coalesce(found, 0) AS result_count, coalesce(page_ids, []) AS page_ids, coalesce(pages, 0) AS pages_covered
FROM asked LEFT JOIN totals USING (request_id) LEFT JOIN lists USING (request_id)
