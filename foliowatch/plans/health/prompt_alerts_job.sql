WITH payloads AS (
    SELECT *, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text END AS doc FROM page_messages
), parsed AS (
    SELECT * EXCLUDE (payload, text, doc),
           doc ->> '$.page_id' AS page_id, doc ->> '$.page_title' AS page_title, doc ->> '$.user_name' AS user_name,
           CASE WHEN json_type(doc, '$.user_is_bot') = 'BOOLEAN'
                THEN (doc ->> '$.user_is_bot') = 'true' END AS user_is_bot,
           CASE WHEN json_type(doc, '$.user_edit_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.user_edit_count' AS INTEGER) END AS user_edit_count,
           doc ->> '$.domain' AS domain, try_cast(doc ->> '$.dt' AS TIMESTAMPTZ) AS dt
    FROM payloads
), kinds (alert_kind, pane_minutes, panes, allowance, check_seconds) AS (
    VALUES ('activity_spike', 5, 12, 60, 3600), ('keyword_burst', 10, 1, 10, 3600), ('bot_share', 1, 1, 1, 3600),
           ('bot_flood', 1, 10, 10, 3600), ('spam_high', 1, 5, 2, 3600)
), checked AS (
    SELECT *, time_bucket(to_seconds(check_seconds), appended_at) AS batch_start FROM parsed, kinds
), clocks AS (
    SELECT alert_kind, batch_start, max(max(dt)) OVER in_order AS seen,
           max(max(dt)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM checked
    GROUP BY alert_kind, batch_start
    WINDOW in_order AS (PARTITION BY alert_kind ORDER BY batch_start)
), keyed AS (
    SELECT *, time_bucket(to_minutes(pane_minutes), dt) AS pane, unnest(CASE alert_kind
        WHEN 'activity_spike' THEN [json_array(domain)::VARCHAR]
        WHEN 'keyword_burst' THEN [word FOR word IN string_split(lower(page_title), ' ')
                                   IF length(word) >= 3 AND word NOT IN ('the', 'file', 'and', 'out')]
        WHEN 'bot_share' THEN ['']
        ELSE [json_array(user_name, user_is_bot)::VARCHAR] END) AS subject
    FROM checked JOIN clocks USING (alert_kind, batch_start)
    WHERE dt IS NOT NULL AND (alert_kind != 'bot_flood' OR user_is_bot)
), spread AS (
    SELECT *, pane + to_minutes(pane_minutes * (1 + unnest(range(panes))) + allowance) AS closes FROM keyed
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY alert_kind, closes, subject, pane ORDER BY batch_start) AS pane_rows
    FROM spread
    WHERE clock IS NULL OR if(alert_kind = 'activity_spike', pane + to_minutes(5 + allowance), closes) > clock
), states AS (
    SELECT DISTINCT alert_kind, closes, subject, batch_start, coalesce(CASE alert_kind
        WHEN 'activity_spike' THEN max(pane_rows) OVER w * count(DISTINCT pane) OVER w >= 3 * count(*) OVER w
        WHEN 'keyword_burst' THEN count(*) OVER w >= 5
        WHEN 'bot_share'
            THEN floor(10000 * count(*) FILTER (user_is_bot) OVER w / nullif(count(user_is_bot) OVER w, 0) + 0.5) > 80
        WHEN 'bot_flood' THEN count(*) OVER w > 50
        ELSE count(*) OVER w > 10 AND NOT user_is_bot
          OR count(DISTINCT domain) OVER w > 1 AND max(user_edit_count) OVER w <= count(*) OVER w END, false) AS holds
    FROM counted
    WINDOW w AS (PARTITION BY alert_kind, closes, subject ORDER BY batch_start)
), issued (batch_start, alert_kind, is_repeat) AS (
    SELECT batch_start, alert_kind, batch_start > min(batch_start) OVER (PARTITION BY alert_kind, closes, subject)
    FROM states
    WHERE holds
    UNION ALL
    SELECT batch_start, alert_kind, NULL FROM clocks
    UNION ALL
    SELECT time_bucket(INTERVAL 1 HOUR, appended_at), 'spam_low',
           if(length(page_title) NOT BETWEEN 4 AND 39, false, NULL)
    FROM parsed
    UNION ALL
    SELECT time_bucket(INTERVAL 1 HOUR, appended_at), 'spam_medium',
           if(regexp_matches(page_title, 'https?://[^\s\v]')
              OR regexp_matches(page_title, '\d[-.\s\v]?\(?\d{1,3}\)?[-.\s\v]?\d{1,4}[-.\s\v]?\d')
              OR regexp_matches(page_title, '(\d[^\n\r\x{85}\x{2028}\x{2029}]*){7}'), false, NULL)
    FROM parsed
)
SELECT batch_start, alert_kind, count(is_repeat) AS issued_alerts, count(*) FILTER (is_repeat) AS repeated_alerts
FROM issued
GROUP BY ALL
