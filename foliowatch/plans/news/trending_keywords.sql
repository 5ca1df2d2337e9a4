WITH words AS (
    SELECT * FROM (SELECT *, unnest(string_split(lower(page_title), ' ')) AS keyword FROM page_creations)
    WHERE length(keyword) >= 3 AND keyword NOT IN ('the', 'file', 'and', 'out')
), counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, dt) AS hour, keyword, count(*) AS occurrences
    FROM words
    WHERE dt IS NOT NULL
    GROUP BY ALL
), grown AS (
    SELECT c.*, coalesce(p.occurrences, 0) AS previous_occurrences,
           c.occurrences / (previous_occurrences + 1) AS growth
    FROM counts c LEFT JOIN counts p ON p.keyword = c.keyword AND p.hour = c.hour - INTERVAL 1 HOUR
    WHERE c.occurrences >= 5
)
SELECT hour,
       row_number() OVER (PARTITION BY hour ORDER BY growth DESC, occurrences DESC, keyword)::INTEGER AS rank_no,
       keyword, occurrences, previous_occurrences, growth
FROM grown
QUALIFY rank_no <= 10
