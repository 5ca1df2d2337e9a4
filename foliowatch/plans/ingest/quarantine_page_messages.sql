WITH payloads AS (
    SELECT *, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text END AS doc
    FROM page_messages
)
SELECT message_seq, appended_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (doc ->> '$.page_id') IS NULL THEN 'no_page_id'
            WHEN (doc ->> '$.user_name') IS NULL THEN 'no_user_name'
            WHEN (doc ->> '$.domain') IS NULL THEN 'no_domain'
            WHEN (doc ->> '$.dt') IS NULL THEN 'no_dt'
            WHEN try_cast(doc ->> '$.dt' AS TIMESTAMPTZ) IS NULL THEN 'bad_dt'
       END AS reason,
       payload
FROM payloads
WHERE reason IS NOT NULL
