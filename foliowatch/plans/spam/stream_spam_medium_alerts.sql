SELECT * EXCLUDE (arrived_at), 'medium' AS severity
FROM page_creations
WHERE regexp_matches(page_title, 'https?://[^\s\v]')
   OR regexp_matches(page_title, '\d[-.\s\v]?\(?\d{1,3}\)?[-.\s\v]?\d{1,4}[-.\s\v]?\d')
   OR regexp_matches(page_title, '(\d[^\n\r\x{85}\x{2028}\x{2029}]*){7}')
