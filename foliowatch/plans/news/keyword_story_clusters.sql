WITH RECURSIVE words AS (
    SELECT * FROM (SELECT *, unnest(string_split(lower(page_title), ' ')) AS keyword FROM page_creations)
    WHERE length(keyword) >= 3 AND keyword NOT IN ('the', 'file', 'and', 'out')
), mentions AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, keyword) AS title_count
    FROM (SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, dt) AS window_start, arrival_seq, keyword FROM words)
    WHERE window_start IS NOT NULL
), links AS (
    SELECT a.window_start, a.keyword, a.title_count, b.keyword AS other
    FROM mentions a JOIN mentions b ON a.arrival_seq = b.arrival_seq AND a.keyword <> b.keyword
    GROUP BY a.window_start, a.keyword, a.title_count, b.keyword, b.title_count
    HAVING count(*) >= 5 AND 5 * count(*) >= greatest(a.title_count, b.title_count)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.window_start, r.keyword, r.title_count, l.other
    FROM reach r JOIN links l ON l.window_start = r.window_start AND l.keyword = r.other
)
SELECT window_start, keyword, title_count, min(other) AS story_id, count(*) AS story_size
FROM reach
GROUP BY ALL
