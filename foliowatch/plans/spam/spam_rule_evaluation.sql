WITH latest AS (
    SELECT * FROM page_creations
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY arrival_seq DESC) = 1
), verdicts AS (
    SELECT page_id, bool_or(is_spam) AS is_spam FROM page_reviews WHERE is_spam IS NOT NULL GROUP BY page_id
), tested AS (
    SELECT rule_name, is_spam,
           CASE rule_name
               WHEN 'short' THEN length(page_title) <= 3
               WHEN 'long' THEN length(page_title) >= 40
               WHEN 'url' THEN regexp_matches(page_title, 'https?://[^\s\v]')
               WHEN 'phone' THEN regexp_matches(page_title, '\d[-.\s\v]?\(?\d{1,3}\)?[-.\s\v]?\d{1,4}[-.\s\v]?\d')
               WHEN 'digits' THEN regexp_matches(page_title, '(\d[^\n\r\x{85}\x{2028}\x{2029}]*){7}')
           END IS TRUE AS flagged
    FROM (SELECT unnest(['short', 'long', 'url', 'phone', 'digits']) AS rule_name)
    LEFT JOIN (latest JOIN verdicts USING (page_id)) ON true
)
SELECT rule_name,
       count(*) FILTER (flagged AND is_spam) AS true_positives,
       count(*) FILTER (flagged AND NOT is_spam) AS false_positives,
       count(*) FILTER (NOT flagged AND is_spam) AS false_negatives,
       true_positives / nullif(count(*) FILTER (flagged), 0) AS rule_precision,
       true_positives / nullif(count(*) FILTER (is_spam), 0) AS rule_recall
FROM tested
GROUP BY rule_name
