SELECT * EXCLUDE (arrived_at), 'low' AS severity
FROM page_creations
WHERE length(page_title) NOT BETWEEN 4 AND 39
