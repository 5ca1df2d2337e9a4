SELECT request_id, endpoint,
       CASE WHEN endpoint IS NULL OR endpoint NOT IN
                 ('domains', 'user_pages', 'page', 'domain_pages', 'hourly_report', 'editor_patterns')
            THEN 'unknown_endpoint'
            WHEN endpoint = 'user_pages' AND user_name IS NULL
              OR endpoint = 'page' AND page_id IS NULL
              OR endpoint IN ('domain_pages', 'hourly_report') AND domain IS NULL
            THEN 'missing_parameter'
            WHEN endpoint = 'page' AND NOT regexp_full_match(page_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN 'bad_id'
            WHEN endpoint IN ('user_pages', 'domain_pages') AND row_limit NOT BETWEEN 1 AND 1000
              OR endpoint = 'hourly_report' AND hours_back NOT BETWEEN 1 AND 168
              OR endpoint = 'editor_patterns' AND min_pages < 1
            THEN 'out_of_range'
            WHEN endpoint = 'domain_pages'
             AND coalesce(from_ts, requested_at - INTERVAL 24 HOUR) >= coalesce(to_ts, requested_at)
            THEN 'bad_time_range'
            ELSE 'ok'
       END AS verdict
FROM read_requests
