-- Any three occurrences may supply sample_pages, so they are left out.
WITH words AS (
    SELECT * FROM (SELECT *, unnest(string_split(lower(page_title), ' ')) AS keyword FROM page_creations)
    WHERE length(keyword) >= 3 AND keyword NOT IN ('the', 'file', 'and', 'out')
)
SELECT time_bucket(INTERVAL 10 MINUTE, dt) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       'keyword_burst' AS alert_type, keyword, count(*) AS occurrences,
       list_sort(list_distinct(list(domain))) AS domains
FROM words
WHERE dt IS NOT NULL
GROUP BY window_start, keyword
HAVING count(*) >= 5
