WITH payloads AS (
    SELECT *, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text END AS doc FROM topic_records
), parsed AS (
    SELECT * EXCLUDE (payload, text, doc),
           doc ->> '$.page_id' AS page_id, doc ->> '$.page_title' AS page_title, doc ->> '$.user_name' AS user_name,
           CASE WHEN json_type(doc, '$.user_is_bot') = 'BOOLEAN'
                THEN (doc ->> '$.user_is_bot') = 'true' END AS user_is_bot,
           CASE WHEN json_type(doc, '$.user_edit_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.user_edit_count' AS INTEGER) END AS user_edit_count,
           doc ->> '$.domain' AS domain, try_cast(doc ->> '$.dt' AS TIMESTAMPTZ) AS dt
    FROM payloads
), keyed AS (
    SELECT 'page_events' AS table_name, [user_name, epoch_us(dt)::VARCHAR] AS parts, * FROM parsed
    UNION ALL
    SELECT 'pages_by_id', [page_id], * FROM parsed
    UNION ALL
    SELECT 'pages_by_domain', [domain, epoch_us(dt)::VARCHAR, page_id], * FROM parsed
)
SELECT table_name, topic_partition, topic_offset, page_id, page_title, user_name, user_is_bot, domain, dt
FROM keyed
WHERE list_count(parts) = len(parts)
QUALIFY row_number() OVER (PARTITION BY table_name, parts
                           ORDER BY appended_at DESC, topic_partition DESC, topic_offset DESC) = 1
