WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY user_name, dt) AS deliveries
    FROM page_creations
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY arrival_seq DESC) = 1
), compared AS (
    SELECT w.*, e.dt IS NULL AS is_new,
           list_filter([CASE WHEN w.domain IS DISTINCT FROM e.domain THEN 'domain' END,
                        CASE WHEN w.page_id IS DISTINCT FROM e.page_id THEN 'page_id' END,
                        CASE WHEN w.page_title IS DISTINCT FROM e.page_title THEN 'page_title' END,
                        CASE WHEN w.user_is_bot IS DISTINCT FROM e.user_is_bot THEN 'user_is_bot' END],
                       lambda name: name IS NOT NULL) AS differing
    FROM winners w LEFT JOIN page_events e ON e.user_name = w.user_name AND e.dt = w.dt
)
SELECT user_name, dt,
       CASE WHEN is_new THEN 'insert' WHEN len(differing) > 0 THEN 'update' ELSE 'unchanged' END AS change_kind,
       CASE WHEN is_new THEN [] ELSE differing END AS changed_columns,
       deliveries, arrival_seq AS winning_seq
FROM compared
