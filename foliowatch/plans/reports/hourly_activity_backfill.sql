WITH used AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, dt) AS hour
    FROM page_events
    WHERE domain IS NOT NULL AND dt < (SELECT time_bucket(INTERVAL 1 HOUR, max(dt)) FROM page_events)
), totals AS (
    SELECT hour, domain, count(*) AS pages_created, count(DISTINCT user_name) AS unique_authors,
           floor(100 * count(*) FILTER (user_is_bot) / greatest(count(*) FILTER (NOT user_is_bot), 1) + 0.5) / 100
               AS bot_human_ratio
    FROM used
    GROUP BY ALL
), leaders AS (
    SELECT hour, domain,
           list({'name': user_name, 'pages': pages, 'is_bot': user_is_bot}
                ORDER BY pages DESC, user_name, user_is_bot NULLS FIRST)[:10] AS top_authors
    FROM (SELECT hour, domain, user_name, user_is_bot, count(*) AS pages FROM used GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM totals JOIN leaders USING (hour, domain)
