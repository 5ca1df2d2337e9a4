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
), timed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, appended_at) AS batch_start,
           time_bucket(INTERVAL 1 MINUTE, dt) AS window_start, dt > appended_at + INTERVAL 1 MINUTE AS held
    FROM parsed
    WHERE dt IS NOT NULL
), clocks AS (
    SELECT batch_start, max(max(dt) FILTER (NOT held)) OVER earlier AS clock
    FROM timed
    GROUP BY batch_start
    WINDOW earlier AS (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, NOT held AND (clock IS NULL OR window_start + INTERVAL 2 MINUTE > clock) AS accepted
    FROM timed JOIN clocks USING (batch_start)
)
SELECT window_start, count(*) FILTER (held) AS held_rows, count(*) FILTER (NOT held AND NOT accepted) AS late_rows,
       count(*) FILTER (accepted) AS accepted_rows, count(*) FILTER (accepted AND user_is_bot) AS bot_count,
       count(*) FILTER (accepted AND NOT user_is_bot) AS human_count
FROM judged
GROUP BY window_start
