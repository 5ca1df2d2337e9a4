WITH kinds (alert_kind, pane_minutes, panes, allowance, check_seconds) AS (
    VALUES ('activity_spike', 5, 12, 60, 60), ('keyword_burst', 10, 1, 10, 60), ('bot_share', 1, 1, 1, 10),
           ('bot_flood', 1, 10, 10, 60), ('spam_high', 1, 5, 2, 60)
), checked AS (
    SELECT *, time_bucket(to_seconds(check_seconds), arrived_at) AS batch_start
    FROM page_creations, kinds
    WHERE dt IS NOT NULL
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
), issued AS (
    SELECT alert_kind, closes, min(batch_start) FILTER (holds) AS first_held, arg_max(holds, batch_start) AS stands
    FROM states
    GROUP BY alert_kind, closes, subject
    HAVING bool_or(holds)
), closings AS (
    SELECT alert_kind, closes, coalesce(min(batch_start) FILTER (seen >= closes), max(batch_start)) AS closed_at
    FROM (SELECT DISTINCT alert_kind, closes FROM issued) JOIN clocks USING (alert_kind)
    GROUP BY ALL
)
SELECT alert_kind, count(stands) AS provisional_alerts, count(*) FILTER (stands) AS confirmed_alerts,
       avg(stands::INTEGER) AS confirmed_share,
       avg(epoch(closed_at) - epoch(first_held)) FILTER (stands) AS mean_lead_seconds
FROM kinds LEFT JOIN (FROM issued JOIN closings USING (alert_kind, closes)) USING (alert_kind)
GROUP BY alert_kind
