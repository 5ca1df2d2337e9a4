WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_events
), outcomes AS (
    SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour,
           CASE WHEN event_type IS DISTINCT FROM 'message' THEN 'not_message'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (doc ->> '$.meta.domain') = 'canary' THEN 'canary'
                WHEN list_count(json_extract_string(doc, [
                         '$.page_title', '$.dt', '$.meta.id', '$.meta.domain', '$.performer.user_text',
                         '$.performer.user_is_bot', '$.performer.user_edit_count'])) < 7 THEN 'incomplete'
                ELSE 'complete'
           END AS outcome
    FROM bodies
)
SELECT hour, outcome, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY hour) AS hour_share
FROM outcomes
GROUP BY hour, outcome
