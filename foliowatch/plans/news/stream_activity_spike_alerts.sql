WITH slots AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, dt) AS slot_start, domain, count(*) AS pages,
           min(arrival_seq) FILTER (page_title IS NOT NULL) AS first_titled,
           coalesce(list(page_title ORDER BY arrival_seq) FILTER (page_title IS NOT NULL), []) AS titles
    FROM page_creations
    WHERE dt IS NOT NULL
    GROUP BY ALL
), spread AS (
    SELECT *, slot_start - to_minutes(5 * unnest(range(12))) AS window_start FROM slots
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, 'activity_spike' AS alert_type, domain,
       max(pages) AS pages_last_5min,
       floor(100 * sum(pages) / count(*) + 0.5) / 100 AS avg_pages_per_5min,
       max(pages) * count(*) / sum(pages) AS spike_ratio,
       first(CASE WHEN len(titles) > 2 THEN [titles[1], titles[-1]] ELSE titles END
             ORDER BY pages DESC, first_titled DESC NULLS LAST) AS sample_pages
FROM spread
GROUP BY window_start, domain
HAVING max(pages) * count(*) >= 3 * sum(pages)
