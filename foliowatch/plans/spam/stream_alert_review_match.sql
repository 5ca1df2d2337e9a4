SELECT arrival_seq, c.page_id, arrived_at, reviewed_at,
       CASE WHEN is_spam THEN 'confirmed' WHEN NOT is_spam THEN 'dismissed' ELSE 'unreviewed' END AS outcome
FROM page_creations c
LEFT JOIN page_reviews r ON r.page_id = c.page_id AND is_spam IS NOT NULL
                        AND reviewed_at BETWEEN arrived_at AND arrived_at + INTERVAL 1 HOUR
WHERE regexp_matches(page_title, 'https?://[^\s\v]')
QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY reviewed_at, is_spam DESC) = 1
