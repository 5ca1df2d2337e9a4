WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS editors
    FROM (SELECT DISTINCT domain, user_name FROM page_events WHERE NOT user_is_bot)
)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.editors AS editors_a, b.editors AS editors_b,
       count(*) AS shared_editors, count(*) / (a.editors + b.editors - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_name = b.user_name AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.editors, b.editors
