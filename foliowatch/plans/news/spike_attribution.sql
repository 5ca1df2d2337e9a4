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
), spiking AS (
    SELECT *, count(user_name) OVER (PARTITION BY slot_start, domain, user_name) AS author_pages
    FROM slotted JOIN spikes USING (slot_start, domain)
)
SELECT slot_start, domain, count(*) AS page_count, count(*) FILTER (user_is_bot) AS bot_pages,
       count(DISTINCT user_name) AS author_count,
       first(user_name ORDER BY author_pages DESC, user_name) AS top_author,
       nullif(max(author_pages), 0) / count(*) AS top_author_share
FROM spiking
GROUP BY slot_start, domain
