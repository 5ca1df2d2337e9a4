WITH words AS (
    SELECT * FROM (SELECT *, unnest(string_split(lower(page_title), ' ')) AS keyword FROM page_creations)
    WHERE length(keyword) >= 3 AND keyword NOT IN ('the', 'file', 'and', 'out')
), used AS (
    SELECT * FROM words WHERE dt IS NOT NULL AND domain IS NOT NULL
), seen AS (
    SELECT keyword, domain, min(dt) AS first_seen, count(*) AS occurrences
    FROM used
    WHERE keyword IN (SELECT keyword FROM used GROUP BY keyword, time_bucket(INTERVAL 10 MINUTE, dt)
                      HAVING count(*) >= 5)
    GROUP BY ALL
)
SELECT *, first_value(domain) OVER earliest AS origin_domain,
       (epoch_us(first_seen) - epoch_us(first_value(first_seen) OVER earliest)) / 1e6 AS lag_seconds
FROM seen
WINDOW earliest AS (PARTITION BY keyword ORDER BY first_seen, domain)
QUALIFY count(*) OVER (PARTITION BY keyword) >= 2
