WITH measures AS (
    SELECT 'bot_share' AS rule_name, NULL::VARCHAR AS user_name,
           floor(10000 * count(*) FILTER (user_is_bot) / nullif(count(user_is_bot), 0) + 0.5) / 100 AS measure
    FROM page_events
    GROUP BY time_bucket(INTERVAL 1 MINUTE, dt)
    UNION ALL
    SELECT 'bot_flood', user_name, count(*)
    FROM (SELECT user_name, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(10))) AS window_start
          FROM page_events WHERE user_is_bot)
    GROUP BY user_name, window_start
    UNION ALL
    SELECT 'human_burst', user_name, count(*)
    FROM (SELECT user_name, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(5))) AS window_start
          FROM page_events WHERE NOT user_is_bot)
    GROUP BY user_name, window_start
), thresholds AS (
    SELECT 'bot_share' AS rule_name, unnest([0.8, 20, 50, 80])::DOUBLE AS threshold
    UNION ALL SELECT 'bot_flood', unnest([25, 50, 100, 200])
    UNION ALL SELECT 'human_burst', unnest([5, 10, 20, 40])
)
SELECT t.rule_name, threshold, count(measure) AS alert_count,
       CASE WHEN t.rule_name <> 'bot_share' THEN count(DISTINCT user_name) END AS account_count
FROM thresholds t LEFT JOIN measures m ON m.rule_name = t.rule_name AND measure > threshold
GROUP BY t.rule_name, threshold
