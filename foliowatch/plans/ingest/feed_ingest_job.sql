WITH bodies AS (
    SELECT feed_seq, CASE WHEN json_valid(body) THEN body END AS doc
    FROM feed_events
    WHERE event_type = 'message'
)
SELECT feed_seq,
       doc ->> '$.page_title' AS page_title,
       doc ->> '$.meta.id' AS page_id,
       doc ->> '$.performer.user_text' AS user_name,
       CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
            THEN (doc ->> '$.performer.user_is_bot') = 'true' END AS user_is_bot,
       CASE WHEN json_type(doc, '$.performer.user_edit_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.performer.user_edit_count' AS INTEGER) END AS user_edit_count,
       doc ->> '$.meta.domain' AS domain,
       try_cast(doc ->> '$.dt' AS TIMESTAMPTZ) AS dt
FROM bodies
WHERE json_type(doc) = 'OBJECT' AND (doc ->> '$.meta.domain') IS DISTINCT FROM 'canary'
