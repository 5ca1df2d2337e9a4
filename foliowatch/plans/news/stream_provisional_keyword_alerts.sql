WITH checked AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at) + INTERVAL 1 MINUTE AS alert_time
    FROM page_creations
    WHERE dt IS NOT NULL
), clocks AS (
    SELECT alert_time, max(max(dt)) OVER earlier AS clock
    FROM checked
    GROUP BY alert_time
    WINDOW earlier AS (ORDER BY alert_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), words AS (
    SELECT *, unnest(string_split(lower(page_title), ' ')) AS keyword,
           time_bucket(INTERVAL 10 MINUTE, dt) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end
    FROM checked JOIN clocks USING (alert_time)
), accepted AS (
    SELECT * RENAME (alert_time AS counted_at) FROM words
    WHERE length(keyword) >= 3 AND keyword NOT IN ('the', 'file', 'and', 'out')
      AND (clock IS NULL OR window_end + INTERVAL 10 MINUTE > clock)
), changes AS (
    SELECT DISTINCT window_start, keyword, counted_at AS alert_time FROM accepted
)
SELECT alert_time, window_start, window_end, 'keyword_burst' AS alert_type, keyword, count(*) AS occurrences,
       list_sort(list_distinct(list(domain))) AS domains, list(page_title ORDER BY arrival_seq)[:3] AS sample_pages
FROM changes JOIN accepted USING (window_start, keyword)
WHERE counted_at <= alert_time
GROUP BY alert_time, window_start, window_end, keyword
HAVING count(*) >= 5
