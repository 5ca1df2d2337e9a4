WITH by_user AS (
    SELECT page_id FROM page_creations
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY arrival_seq DESC) = 1
), by_domain AS (
    SELECT DISTINCT domain, dt, page_id FROM page_creations WHERE domain IS NOT NULL AND dt IS NOT NULL
), counted AS (
    SELECT page_id,
           (SELECT count(*) FROM by_user u WHERE u.page_id = p.page_id) AS rows_by_user,
           (SELECT count(*) FROM by_domain d WHERE d.page_id = p.page_id) AS rows_by_domain
    FROM (SELECT DISTINCT page_id FROM page_creations WHERE page_id IS NOT NULL) p
)
SELECT *, CASE WHEN rows_by_user <= 1 AND rows_by_domain <= 1 THEN 'missing'
               WHEN rows_by_user > 0 AND rows_by_domain > 0 THEN 'doubled'
               ELSE 'both' END AS problem
FROM counted
WHERE rows_by_user <> 1 OR rows_by_domain <> 1
