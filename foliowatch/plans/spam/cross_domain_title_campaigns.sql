SELECT user_name, trim(regexp_replace(lower(page_title), '[_ ]+', ' ', 'g'), ' ') AS title_key,
       list_sort(list_distinct(list(domain))) AS domains, count(DISTINCT page_id) AS page_count,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM page_creations
WHERE user_name IS NOT NULL AND domain IS NOT NULL AND dt IS NOT NULL AND user_is_bot IS NOT TRUE
  AND title_key <> ''
GROUP BY user_name, title_key
HAVING count(DISTINCT domain) >= 2
