WITH bodies AS (
    SELECT feed_seq, CASE WHEN json_valid(body) THEN body END AS doc
    FROM feed_events
    WHERE event_type = 'message'
), parsed AS (
    SELECT feed_seq,
           doc ->> '$.performer.user_text' AS user_name,
           CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
                THEN (doc ->> '$.performer.user_is_bot') = 'true' END AS user_is_bot,
           doc ->> '$.meta.domain' AS domain,
           try_cast(doc ->> '$.dt' AS TIMESTAMPTZ) AS dt
    FROM bodies
), kept AS (
    SELECT * FROM parsed
    WHERE domain IS DISTINCT FROM 'canary' AND user_name IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY feed_seq DESC) = 1
)
SELECT time_bucket(INTERVAL 1 HOUR, dt) AS hour, domain, count(*) AS pages_created,
       floor(100 * count(*) FILTER (user_is_bot) / greatest(count(*) FILTER (NOT user_is_bot), 1) + 0.5) / 100
           AS bot_human_ratio
FROM kept
WHERE domain IS NOT NULL AND dt < (SELECT time_bucket(INTERVAL 1 HOUR, max(dt)) FROM kept)
GROUP BY ALL
