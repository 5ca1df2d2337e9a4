WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, dt) AS slot_start FROM page_creations
), slots AS (
    SELECT slot_start, domain, count(*) AS pages FROM slotted GROUP BY ALL
), spikes AS (
    SELECT s.slot_start, s.domain, s.pages, count(*) AS active_slots, sum(t.pages) AS hour_pages
    FROM slots s
    JOIN slots t ON t.domain = s.domain AND t.slot_start BETWEEN s.slot_start - INTERVAL 55 MINUTE AND s.slot_start
    GROUP BY s.slot_start, s.domain, s.pages
    HAVING s.pages * count(*) >= 3 * sum(t.pages)
), words AS (
    SELECT * FROM (SELECT *, unnest(string_split(lower(page_title), ' ')) AS keyword FROM page_creations)
    WHERE length(keyword) >= 3 AND keyword NOT IN ('the', 'file', 'and', 'out')
), placed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, dt) AS slot_start, domain, keyword,
           count(*) OVER (PARTITION BY keyword, time_bucket(INTERVAL 10 MINUTE, dt)) AS burst_occurrences
    FROM words
    WHERE dt IS NOT NULL AND domain IS NOT NULL
)
SELECT slot_start, domain, keyword, pages AS spike_pages, count(*) AS spike_occurrences, burst_occurrences
FROM placed JOIN spikes USING (slot_start, domain)
WHERE burst_occurrences >= 5
GROUP BY ALL
