WITH payloads AS (
    SELECT message_seq, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text END AS doc
    FROM page_messages
)
SELECT message_seq,
       doc ->> '$.page_title' AS page_title,
       doc ->> '$.page_id' AS page_id,
       doc ->> '$.user_name' AS user_name,
       CASE WHEN json_type(doc, '$.user_is_bot') = 'BOOLEAN'
            THEN (doc ->> '$.user_is_bot') = 'true' END AS user_is_bot,
       CASE WHEN json_type(doc, '$.user_edit_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.user_edit_count' AS INTEGER) END AS user_edit_count,
       doc ->> '$.domain' AS domain,
       try_cast(doc ->> '$.dt' AS TIMESTAMPTZ) AS dt
FROM payloads
