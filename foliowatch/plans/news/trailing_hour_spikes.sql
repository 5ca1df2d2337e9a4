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
)
SELECT slot_start, domain, pages AS pages_last_5min, active_slots::INTEGER AS active_slots,
       hour_pages / active_slots AS avg_pages_per_5min, pages * active_slots / hour_pages AS spike_ratio
FROM spikes
